-- Visits: each accepted 'in' with the member's next accepted event.
WITH v AS ({{door_verdicts}}),
acc AS (SELECT *, lead(event_id) OVER w AS next_id, lead(ts) OVER w AS next_ts, lead(ts_us) OVER w AS next_us
        FROM v WHERE r0 IS NULL AND event_type <> prev WINDOW w AS (PARTITION BY member_id ORDER BY ts_us, event_id))
SELECT event_id AS in_event_id, member_id, ts AS check_in, next_id AS out_event_id, next_ts AS check_out,
       CAST(floor((next_us - ts_us) / 1000000) AS BIGINT) AS duration_seconds
FROM acc WHERE event_type = 'in'
