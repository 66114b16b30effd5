-- Members never seen or last seen 14 or more days before the reporting date.
WITH l AS (SELECT m.member_id, m.full_name AS member_name, max(a.check_in_date) AS last_visit
           FROM members m LEFT JOIN attendance a ON a.member_id = m.member_id GROUP BY m.member_id, m.full_name)
SELECT member_id, member_name, last_visit, CAST(DATE '2026-08-13' - last_visit AS INT) AS days_inactive
FROM l WHERE last_visit IS NULL OR DATE '2026-08-13' - last_visit >= 14
ORDER BY days_inactive DESC NULLS LAST, member_id
