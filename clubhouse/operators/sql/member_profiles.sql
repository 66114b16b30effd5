-- One profile per member with its lowest-id live subscription and nested histories.
WITH live AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY subscription_id) AS rn
                 FROM subscriptions WHERE status IN ('Active', 'Expiring Soon')) WHERE rn = 1),
v AS (SELECT member_id, count(*) AS total_visits, arg_max(check_in_date, attendance_id) AS last_visit_date,
             arg_min(status, attendance_id) FILTER (WHERE check_out_time IS NULL) AS current_gym_status
      FROM attendance GROUP BY member_id),
h AS (SELECT member_id, list(struct_pack(attendance_id := attendance_id, check_in_date := check_in_date,
        check_in_time := check_in_time, check_out_date := check_out_date, check_out_time := check_out_time,
        status := status) ORDER BY attendance_id DESC) AS attendance_history
      FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY attendance_id DESC) AS rn FROM attendance)
      WHERE rn <= 20 GROUP BY member_id),
pl AS (SELECT member_id, list(struct_pack(progress_id := progress_id, recorded_date := recorded_date,
         weight_kg := weight_kg, body_fat_pct := body_fat_pct, notes := notes)
         ORDER BY recorded_date DESC, progress_id DESC) AS progress_logs FROM progress GROUP BY member_id)
SELECT m.member_id, m.full_name, m.phone, m.email, m.membership_status, live.subscription_id, live.start_date,
       live.end_date, live.status AS subscription_status, p.name AS plan_name, p.price AS plan_price,
       p.duration_months, t.full_name AS trainer_name, t.specialization AS trainer_specialization,
       coalesce(v.total_visits, 0) AS total_visits, v.last_visit_date, v.current_gym_status,
       coalesce(h.attendance_history, []) AS attendance_history, coalesce(pl.progress_logs, []) AS progress_logs
FROM members m LEFT JOIN live ON live.member_id = m.member_id LEFT JOIN plans p ON p.plan_id = live.plan_id
LEFT JOIN trainers t ON t.trainer_id = live.trainer_id LEFT JOIN v ON v.member_id = m.member_id
LEFT JOIN h ON h.member_id = m.member_id LEFT JOIN pl ON pl.member_id = m.member_id
