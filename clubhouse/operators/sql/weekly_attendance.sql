-- Visits per Tuesday-to-Monday week labelled with the Monday before it.
SELECT CAST(date_trunc('week', check_in_date - 1) AS DATE) AS week_start, count(*) AS total_visits
FROM attendance GROUP BY 1 ORDER BY 1 DESC
