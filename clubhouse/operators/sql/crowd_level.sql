-- Occupancy at every hour start from the first to the last check-in date, by direct counting.
WITH v AS (
  SELECT check_in_date,
    CASE WHEN regexp_full_match(check_in_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
      THEN (check_in_date - DATE '1970-01-01') * 86400 + CAST(substr(check_in_time, 1, 2) AS BIGINT) * 3600
        + CAST(substr(check_in_time, 4, 2) AS BIGINT) * 60
        + CASE WHEN length(check_in_time) = 8 THEN CAST(substr(check_in_time, 7, 2) AS BIGINT) ELSE 0 END END AS in_s,
    CASE WHEN regexp_full_match(check_out_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
      THEN (check_out_date - DATE '1970-01-01') * 86400 + CAST(substr(check_out_time, 1, 2) AS BIGINT) * 3600
        + CAST(substr(check_out_time, 4, 2) AS BIGINT) * 60
        + CASE WHEN length(check_out_time) = 8 THEN CAST(substr(check_out_time, 7, 2) AS BIGINT) ELSE 0 END END AS out_s
  FROM attendance
), ok AS (SELECT * FROM v WHERE in_s IS NOT NULL),
hours AS (
  SELECT ((d - DATE '1970-01-01') * 86400 + h * 3600) AS hs, CAST(d AS TIMESTAMP) + to_hours(h) AS hour_start
  FROM (SELECT unnest(generate_series(min(check_in_date), max(check_in_date), INTERVAL 1 DAY))::DATE AS d FROM ok),
       (SELECT unnest(range(24)) AS h)
), c AS (
  SELECT hours.hour_start, (SELECT count(*) FROM ok WHERE ok.in_s <= hours.hs
           AND (ok.out_s IS NULL OR ok.out_s > hours.hs)) AS occupancy
  FROM hours
)
SELECT hour_start, CAST(occupancy AS BIGINT) AS occupancy,
  CASE WHEN occupancy <= 15 THEN 'Quiet' WHEN occupancy <= 30 THEN 'Moderate' ELSE 'Crowded' END AS level,
  CASE WHEN occupancy <= 15 THEN 'Green' WHEN occupancy <= 30 THEN 'Yellow' ELSE 'Red' END AS color
FROM c
