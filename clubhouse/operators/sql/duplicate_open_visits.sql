-- Visits added after a member's first open visit.
WITH f AS (SELECT member_id, min(attendance_id) AS first_open_id FROM attendance
           WHERE status = 'Checked In' AND check_out_time IS NULL GROUP BY member_id)
SELECT a.attendance_id, a.member_id, f.first_open_id FROM attendance a JOIN f ON f.member_id = a.member_id
WHERE a.attendance_id > f.first_open_id
