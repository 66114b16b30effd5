-- One-row dashboard.
WITH m AS (SELECT count(*) AS total_members,
             count(*) FILTER (WHERE membership_status = 'Active') AS active_members,
             count(*) FILTER (WHERE membership_status = 'Expiring Soon') AS expiring_soon,
             count(*) FILTER (WHERE membership_status = 'Expired') AS expired_members FROM members),
     a AS (SELECT count(*) FILTER (WHERE status = 'Checked In' AND check_out_time IS NULL) AS inside_gym,
             count(*) FILTER (WHERE check_in_date = DATE '2026-08-13') AS today_check_ins FROM attendance),
     t AS (SELECT count(*) FILTER (WHERE status = 'Active') AS total_trainers FROM trainers)
SELECT total_members, active_members, expiring_soon, expired_members, inside_gym,
  CASE WHEN inside_gym <= 15 THEN 'Quiet' WHEN inside_gym <= 30 THEN 'Moderate' ELSE 'Crowded' END AS crowd_level,
  CASE WHEN inside_gym <= 15 THEN 'Green' WHEN inside_gym <= 30 THEN 'Yellow' ELSE 'Red' END AS crowd_color,
  today_check_ins, total_trainers
FROM m, a, t
