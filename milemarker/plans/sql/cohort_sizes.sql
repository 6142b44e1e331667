SELECT strftime(register_date, '%Y-%m') AS cohort_month, count(*) AS cohort_users
FROM app_users
GROUP BY ALL
