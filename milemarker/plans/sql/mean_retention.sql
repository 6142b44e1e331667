-- uses: cohort_retention
SELECT activity_window, count(*) AS cohorts, avg(retention_rate) AS mean_retention_rate
FROM cohort_retention
GROUP BY ALL
