-- Visits per day for the 30 latest dates that had visits.
SELECT check_in_date AS date, count(*) AS total_visitors,
       count(*) FILTER (WHERE check_out_time IS NULL) AS currently_inside,
       count(*) FILTER (WHERE check_out_time IS NOT NULL) AS completed_visits
FROM attendance GROUP BY check_in_date ORDER BY date DESC LIMIT 30
