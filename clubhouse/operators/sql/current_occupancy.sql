-- Open visits with member, each live subscription, plan, trainer and whole minutes inside at now.
WITH o AS (
  SELECT a.*,
    CASE WHEN regexp_full_match(check_in_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
      THEN (check_in_date - DATE '1970-01-01') * 86400 + CAST(substr(check_in_time, 1, 2) AS BIGINT) * 3600
        + CAST(substr(check_in_time, 4, 2) AS BIGINT) * 60
        + CASE WHEN length(check_in_time) = 8 THEN CAST(substr(check_in_time, 7, 2) AS BIGINT) ELSE 0 END END AS in_s
  FROM attendance a WHERE status = 'Checked In' AND check_out_time IS NULL
), d AS (SELECT (DATE '2026-08-13' - DATE '1970-01-01') * 86400 + 20 * 3600 - in_s AS x, o.* FROM o)
SELECT d.attendance_id, s.subscription_id, d.member_id, m.full_name, m.phone, m.membership_status,
       p.name AS plan_name, t.full_name AS trainer_name, d.check_in_date, d.check_in_time,
       CAST(CASE WHEN x >= 0 THEN x // 60 ELSE -((-x) // 60) END AS BIGINT) AS duration_minutes
FROM d JOIN members m ON m.member_id = d.member_id
LEFT JOIN subscriptions s ON s.member_id = d.member_id AND s.status IN ('Active', 'Expiring Soon')
LEFT JOIN plans p ON p.plan_id = s.plan_id
LEFT JOIN trainers t ON t.trainer_id = s.trainer_id
ORDER BY d.check_in_time
