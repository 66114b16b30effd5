-- Verdicts on check-in requests and the visits they open.
WITH p AS ({{parse_change_requests}}),
r AS (SELECT p.seq, p.valid, p.member_id, c.received_at FROM p JOIN change_requests c ON c.seq = p.seq WHERE p.kind = 'check_in'),
j AS (SELECT r.*, CASE WHEN NOT valid THEN 'invalid'
                       WHEN m.member_id IS NULL THEN 'unknown_member'
                       WHEN m.membership_status IN ('Expired', 'Inactive') THEN 'blocked'
                       WHEN EXISTS (SELECT 1 FROM attendance a WHERE a.member_id = r.member_id AND a.status = 'Checked In'
                                    AND a.check_out_time IS NULL) THEN 'already_inside' END AS r0
      FROM r LEFT JOIN members m ON m.member_id = r.member_id),
k AS (SELECT *, CASE WHEN r0 IS NULL AND row_number() OVER (PARTITION BY member_id, r0 IS NULL ORDER BY seq) > 1
                     THEN 'already_inside' ELSE r0 END AS reason FROM j),
a AS (SELECT *, CASE WHEN reason IS NULL THEN (SELECT max(attendance_id) FROM attendance)
                     + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS attendance_id FROM k)
SELECT seq, reason IS NULL AS accepted, reason, member_id, attendance_id,
  CASE WHEN reason IS NULL THEN CAST(timezone('UTC', received_at) AS DATE) END AS check_in_date,
  CASE WHEN reason IS NULL THEN strftime(timezone('UTC', received_at), '%H:%M:%S') END AS check_in_time
FROM a
