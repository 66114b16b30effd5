-- Members holding at least 0.1% of the visits of the 31 days up to the reporting date (exact counts).
WITH r AS (SELECT member_id FROM attendance WHERE check_in_date BETWEEN DATE '2026-08-13' - 30 AND DATE '2026-08-13'),
n AS (SELECT count(*) AS total FROM r)
SELECT member_id, CAST(count(*) AS DOUBLE) AS est_visits, count(*) / max(n.total) AS share
FROM r, n GROUP BY member_id HAVING count(*) >= 0.001 * max(n.total)
