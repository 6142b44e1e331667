-- uses: affinity_outcomes
WITH midranks AS (
    SELECT label, (rank() OVER by_score + count(*) OVER by_score) / 2 AS midrank
    FROM affinity_outcomes
    WINDOW by_score AS (ORDER BY score)
)
SELECT
    count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives,
    (avg(midrank) FILTER (label = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS auc
FROM midranks
