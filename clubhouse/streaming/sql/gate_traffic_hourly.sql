-- Hourly traffic per gate from distinct, non-late door events.
WITH e AS (SELECT DISTINCT * FROM door_events),
k AS (SELECT *, to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour_start FROM e
      WHERE epoch_us(received_at) - epoch_us(ts) <= 3600000000)
SELECT hour_start, gate, count(*) FILTER (WHERE event_type = 'in') AS ins, count(*) FILTER (WHERE event_type = 'out') AS outs,
       count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('in', 'out')) AS other,
       count(DISTINCT member_id) AS distinct_members
FROM k GROUP BY hour_start, gate
