-- Lifetime visits for every member.
SELECT m.member_id, m.full_name AS member_name, count(a.attendance_id) AS total_visits
FROM members m LEFT JOIN attendance a ON a.member_id = m.member_id
GROUP BY m.member_id, m.full_name ORDER BY total_visits DESC, m.member_id
