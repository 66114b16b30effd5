-- Verdicts on member status changes.
WITH p AS ({{parse_change_requests}}),
r AS (SELECT p.seq, p.valid, p.member_id,
        CASE WHEN p.reason IS NULL OR p.reason NOT IN ('malformed') THEN trim(json_extract_string(c.body, '$.status')) END AS status
      FROM p JOIN (SELECT seq, CASE WHEN json_valid(body) THEN body END AS body FROM change_requests) c ON c.seq = p.seq
      WHERE p.kind = 'set_member_status')
SELECT seq, reason IS NULL AS accepted, reason, member_id, status FROM (
  SELECT *, CASE WHEN NOT valid THEN 'invalid'
                 WHEN member_id NOT IN (SELECT member_id FROM members) THEN 'unknown_member'
                 WHEN status IS NULL OR status NOT IN ('Active', 'Expiring Soon', 'Expired', 'Inactive') THEN 'status' END AS reason
  FROM r)
