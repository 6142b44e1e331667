-- uses: operations_scorecard
WITH labelled AS (
    SELECT domain || ': ' || metric || ' / ' || coalesce(segment, 'None') AS label, rate
    FROM operations_scorecard
    WHERE domain <> 'contact_policy'
)
SELECT row_number() OVER (ORDER BY rate NULLS LAST, label)::INT AS position, label, rate
FROM labelled
QUALIFY position <= 12
