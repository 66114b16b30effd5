-- Visits that began on the reporting date, newest id first.
SELECT a.attendance_id, a.member_id, m.full_name, m.phone, a.check_in_date, a.check_in_time,
       a.check_out_date, a.check_out_time, a.status
FROM attendance a JOIN members m ON m.member_id = a.member_id
WHERE a.check_in_date = DATE '2026-08-13' ORDER BY a.attendance_id DESC
