-- The 20 highest-id visits of every member.
SELECT member_id, attendance_id, position, check_in_date, check_in_time, check_out_date, check_out_time, status
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY member_id ORDER BY attendance_id DESC) AS INT) AS position
      FROM attendance) WHERE position <= 20
