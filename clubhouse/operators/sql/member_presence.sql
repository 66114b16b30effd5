-- Every member flagged inside when it holds an open visit.
SELECT m.member_id, EXISTS (SELECT 1 FROM attendance a WHERE a.member_id = m.member_id
  AND a.status = 'Checked In' AND a.check_out_time IS NULL) AS inside
FROM members m
