-- Mean completed-visit minutes (1 decimal) and completed visits per member.
WITH v AS (
  SELECT member_id,
    CASE WHEN regexp_full_match(check_in_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
      THEN (check_in_date - DATE '1970-01-01') * 86400 + CAST(substr(check_in_time, 1, 2) AS BIGINT) * 3600
        + CAST(substr(check_in_time, 4, 2) AS BIGINT) * 60
        + CASE WHEN length(check_in_time) = 8 THEN CAST(substr(check_in_time, 7, 2) AS BIGINT) ELSE 0 END END AS in_s,
    CASE WHEN regexp_full_match(check_out_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
      THEN (check_out_date - DATE '1970-01-01') * 86400 + CAST(substr(check_out_time, 1, 2) AS BIGINT) * 3600
        + CAST(substr(check_out_time, 4, 2) AS BIGINT) * 60
        + CASE WHEN length(check_out_time) = 8 THEN CAST(substr(check_out_time, 7, 2) AS BIGINT) ELSE 0 END END AS out_s
  FROM attendance WHERE check_out_time IS NOT NULL
), g AS (SELECT member_id, count(*) AS completed_visits, sum(out_s - in_s) AS s, count(out_s - in_s) AS n
         FROM v GROUP BY member_id)
SELECT g.member_id, m.full_name AS member_name,
  CAST(CASE WHEN n > 0 THEN sign(s) * ((abs(s) * 20 + 60 * n) // (120 * n)) / 10.0 END AS DOUBLE) AS avg_duration_minutes,
  completed_visits
FROM g JOIN members m ON m.member_id = g.member_id ORDER BY avg_duration_minutes DESC NULLS LAST
