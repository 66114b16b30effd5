-- Every distinct door event that visit tracking does not accept, with the reason.
WITH v AS ({{door_verdicts}})
SELECT event_id, member_id, event_type, ts,
  coalesce(r0, CASE WHEN event_type = 'in' THEN 'already_inside' ELSE 'not_inside' END) AS reason
FROM v WHERE r0 IS NOT NULL OR event_type = prev
