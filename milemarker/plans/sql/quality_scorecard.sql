-- uses: quality_checks
SELECT
    'data_quality' AS domain,
    check_name AS metric,
    check_status AS segment,
    checked_rows - failed_rows AS numerator,
    checked_rows AS denominator,
    round(round(1e6 - 1e6 * fail_rate) / 100) / 1e4 AS rate,
    failed_rows::DOUBLE AS value
FROM quality_checks
