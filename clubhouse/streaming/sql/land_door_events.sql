-- Every distinct door event with the UTC date of its time.
SELECT DISTINCT event_id, member_id, event_type, ts, gate, received_at, CAST(timezone('UTC', ts) AS DATE) AS event_date
FROM door_events
