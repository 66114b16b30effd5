-- Members with fewer than 4 visits since 30 days before the reporting date.
SELECT m.member_id, m.full_name AS member_name, count(a.attendance_id) AS visits_count
FROM members m LEFT JOIN attendance a ON a.member_id = m.member_id AND a.check_in_date >= DATE '2026-08-13' - 30
GROUP BY m.member_id, m.full_name HAVING count(a.attendance_id) < 4 ORDER BY visits_count, m.member_id
