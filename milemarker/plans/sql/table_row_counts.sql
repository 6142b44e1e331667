-- uses: table_keys
SELECT table_name, count(*) AS row_count FROM table_keys GROUP BY ALL
