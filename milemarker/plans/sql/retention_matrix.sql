-- uses: cohort_retention
SELECT
    cohort_month,
    max(retention_rate) FILTER (activity_window = 'W1_D0_6') AS w1_d0_6,
    max(retention_rate) FILTER (activity_window = 'W2_D7_13') AS w2_d7_13,
    max(retention_rate) FILTER (activity_window = 'W3_D14_20') AS w3_d14_20,
    max(retention_rate) FILTER (activity_window = 'W4_D21_30') AS w4_d21_30
FROM cohort_retention
GROUP BY ALL
