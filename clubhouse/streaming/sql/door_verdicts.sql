-- Door events with their stateless verdict and, for the rest, the previous remaining event's type.
WITH e AS (SELECT DISTINCT * FROM door_events),
c AS (SELECT e.event_id, e.member_id, e.event_type, e.ts, epoch_us(e.ts) AS ts_us,
        CASE WHEN epoch_us(e.received_at) - epoch_us(e.ts) > 3600000000 THEN 'late'
             WHEN e.event_type IS NULL OR e.event_type NOT IN ('in', 'out') THEN 'bad_type'
             WHEN m.member_id IS NULL THEN 'unknown_member'
             WHEN e.event_type = 'in' AND m.membership_status IN ('Expired', 'Inactive') THEN 'blocked' END AS r0
      FROM e LEFT JOIN members m ON m.member_id = e.member_id)
SELECT c.*, CASE WHEN r0 IS NULL THEN lag(event_type, 1, 'out') OVER (PARTITION BY member_id, r0 IS NULL ORDER BY ts_us, event_id) END AS prev
FROM c
