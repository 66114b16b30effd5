-- Check-ins and mean completed minutes (each visit truncated to whole minutes) per time slot.
WITH v AS (
  SELECT check_in_time, check_out_time,
    CASE WHEN regexp_full_match(check_in_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
      THEN CAST(substr(check_in_time, 1, 2) AS INT) END AS h,
    CASE WHEN regexp_full_match(check_in_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
      THEN (check_in_date - DATE '1970-01-01') * 86400 + CAST(substr(check_in_time, 1, 2) AS BIGINT) * 3600
        + CAST(substr(check_in_time, 4, 2) AS BIGINT) * 60
        + CASE WHEN length(check_in_time) = 8 THEN CAST(substr(check_in_time, 7, 2) AS BIGINT) ELSE 0 END END AS in_s,
    CASE WHEN regexp_full_match(check_out_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
      THEN (check_out_date - DATE '1970-01-01') * 86400 + CAST(substr(check_out_time, 1, 2) AS BIGINT) * 3600
        + CAST(substr(check_out_time, 4, 2) AS BIGINT) * 60
        + CASE WHEN length(check_out_time) = 8 THEN CAST(substr(check_out_time, 7, 2) AS BIGINT) ELSE 0 END END AS out_s
  FROM attendance
), s AS (
  SELECT CASE WHEN h BETWEEN 8 AND 9 THEN '08:00 - 10:00' WHEN h BETWEEN 10 AND 11 THEN '10:00 - 12:00'
              WHEN h BETWEEN 12 AND 14 THEN '12:00 - 15:00' WHEN h BETWEEN 15 AND 16 THEN '15:00 - 17:00'
              WHEN h BETWEEN 17 AND 18 THEN '17:00 - 19:00' WHEN h BETWEEN 19 AND 20 THEN '19:00 - 21:00'
              ELSE '21:00 - 23:59' END AS time_slot,
         CASE WHEN check_out_time IS NOT NULL AND out_s IS NOT NULL AND in_s IS NOT NULL THEN
           CASE WHEN out_s - in_s >= 0 THEN (out_s - in_s) // 60 ELSE -((in_s - out_s) // 60) END END AS m
  FROM v
), g AS (SELECT time_slot, count(*) AS total_check_ins, sum(m) AS s, count(m) AS n FROM s GROUP BY time_slot)
SELECT time_slot, total_check_ins,
  CAST(CASE WHEN n > 0 THEN sign(s) * ((abs(s) * 2 + n) // (2 * n)) END AS DOUBLE) AS avg_duration_minutes
FROM g ORDER BY total_check_ins DESC
