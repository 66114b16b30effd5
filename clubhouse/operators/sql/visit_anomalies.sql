-- One row per visit and anomaly.
WITH v AS (
  SELECT attendance_id, member_id, status, check_in_date, check_in_time, check_out_time,
    coalesce(regexp_full_match(check_in_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?'), false) AS in_ok,
    coalesce(regexp_full_match(check_out_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?'), false) AS out_ok,
    CASE WHEN regexp_full_match(check_in_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
      THEN (check_in_date - DATE '1970-01-01') * 86400 + CAST(substr(check_in_time, 1, 2) AS BIGINT) * 3600
        + CAST(substr(check_in_time, 4, 2) AS BIGINT) * 60
        + CASE WHEN length(check_in_time) = 8 THEN CAST(substr(check_in_time, 7, 2) AS BIGINT) ELSE 0 END END AS in_s,
    CASE WHEN regexp_full_match(check_out_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
      THEN (check_out_date - DATE '1970-01-01') * 86400 + CAST(substr(check_out_time, 1, 2) AS BIGINT) * 3600
        + CAST(substr(check_out_time, 4, 2) AS BIGINT) * 60
        + CASE WHEN length(check_out_time) = 8 THEN CAST(substr(check_out_time, 7, 2) AS BIGINT) ELSE 0 END END AS out_s
  FROM attendance)
SELECT attendance_id, member_id, 'bad_check_in_time' AS anomaly FROM v WHERE NOT in_ok
UNION ALL SELECT attendance_id, member_id, 'bad_check_out_time' FROM v WHERE check_out_time IS NOT NULL AND NOT out_ok
UNION ALL SELECT attendance_id, member_id, 'out_before_in' FROM v WHERE out_s < in_s
UNION ALL SELECT attendance_id, member_id, 'over_12_hours' FROM v WHERE out_s - in_s > 43200
UNION ALL SELECT attendance_id, member_id, 'checked_out_without_time' FROM v WHERE status = 'Checked Out' AND check_out_time IS NULL
UNION ALL SELECT attendance_id, member_id, 'checked_in_with_time' FROM v WHERE status = 'Checked In' AND check_out_time IS NOT NULL
UNION ALL SELECT attendance_id, member_id, 'future' FROM v WHERE check_in_date > DATE '2026-08-13'
UNION ALL SELECT attendance_id, member_id, 'stale_open' FROM v WHERE status = 'Checked In' AND check_out_time IS NULL
  AND ((DATE '2026-08-13' - DATE '1970-01-01') * 86400 + 72000) - in_s > 43200
