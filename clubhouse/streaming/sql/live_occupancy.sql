-- Hourly entries, exits and running occupancy from accepted door events.
WITH v AS ({{door_verdicts}}),
acc AS (SELECT ts_us, CASE WHEN event_type = 'in' THEN 1 ELSE -1 END AS d FROM v WHERE r0 IS NULL AND event_type <> prev),
h AS (SELECT floor(ts_us / 3600000000) AS hk, count(*) FILTER (WHERE d = 1) AS ins, count(*) FILTER (WHERE d = -1) AS outs
      FROM acc GROUP BY 1),
o AS (SELECT to_timestamp(hk * 3600) AS hour_start, ins, outs,
        CAST(sum(ins - outs) OVER (ORDER BY hk ROWS UNBOUNDED PRECEDING) AS BIGINT) AS occupancy FROM h)
SELECT hour_start, ins, outs, occupancy,
  CASE WHEN occupancy <= 15 THEN 'Quiet' WHEN occupancy <= 30 THEN 'Moderate' ELSE 'Crowded' END AS level,
  CASE WHEN occupancy <= 15 THEN 'Green' WHEN occupancy <= 30 THEN 'Yellow' ELSE 'Red' END AS color
FROM o
