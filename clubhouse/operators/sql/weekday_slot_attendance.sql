-- Check-ins by ISO weekday and time slot.
WITH s AS (
  SELECT CAST(isodow(check_in_date) AS INT) AS weekday,
    CASE WHEN regexp_full_match(check_in_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
      THEN CAST(substr(check_in_time, 1, 2) AS INT) END AS h
  FROM attendance)
SELECT weekday,
  CASE WHEN h BETWEEN 8 AND 9 THEN '08:00 - 10:00' WHEN h BETWEEN 10 AND 11 THEN '10:00 - 12:00'
       WHEN h BETWEEN 12 AND 14 THEN '12:00 - 15:00' WHEN h BETWEEN 15 AND 16 THEN '15:00 - 17:00'
       WHEN h BETWEEN 17 AND 18 THEN '17:00 - 19:00' WHEN h BETWEEN 19 AND 20 THEN '19:00 - 21:00'
       ELSE '21:00 - 23:59' END AS time_slot, count(*) AS total_check_ins
FROM s GROUP BY 1, 2
