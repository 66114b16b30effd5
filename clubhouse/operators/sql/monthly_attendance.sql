-- Per month: visits, distinct members, visits per day that had visits (1 decimal, halves up).
WITH g AS (SELECT strftime(check_in_date, '%Y-%m') AS month, count(*) AS total_visits,
             count(DISTINCT member_id) AS unique_members_attending, count(DISTINCT check_in_date) AS days
           FROM attendance GROUP BY 1)
SELECT month, total_visits, unique_members_attending,
  CAST(((total_visits * 20 + days) // (2 * days)) / 10.0 AS DOUBLE) AS avg_daily_attendance
FROM g ORDER BY month DESC
