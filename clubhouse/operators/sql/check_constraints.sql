-- Every broken required-field, allowed-value and range rule.
SELECT 'plans' AS table_name, plan_id AS row_key, 'not_null:name' AS rule FROM plans WHERE name IS NULL
UNION ALL
SELECT 'plans' AS table_name, plan_id AS row_key, 'not_null:duration_months' AS rule FROM plans WHERE duration_months IS NULL
UNION ALL
SELECT 'plans' AS table_name, plan_id AS row_key, 'not_null:price' AS rule FROM plans WHERE price IS NULL
UNION ALL
SELECT 'plans' AS table_name, plan_id AS row_key, 'not_null:status' AS rule FROM plans WHERE status IS NULL
UNION ALL
SELECT 'trainers' AS table_name, trainer_id AS row_key, 'not_null:full_name' AS rule FROM trainers WHERE full_name IS NULL
UNION ALL
SELECT 'trainers' AS table_name, trainer_id AS row_key, 'not_null:hire_date' AS rule FROM trainers WHERE hire_date IS NULL
UNION ALL
SELECT 'trainers' AS table_name, trainer_id AS row_key, 'not_null:status' AS rule FROM trainers WHERE status IS NULL
UNION ALL
SELECT 'members' AS table_name, member_id AS row_key, 'not_null:full_name' AS rule FROM members WHERE full_name IS NULL
UNION ALL
SELECT 'members' AS table_name, member_id AS row_key, 'not_null:phone' AS rule FROM members WHERE phone IS NULL
UNION ALL
SELECT 'members' AS table_name, member_id AS row_key, 'not_null:registration_date' AS rule FROM members WHERE registration_date IS NULL
UNION ALL
SELECT 'members' AS table_name, member_id AS row_key, 'not_null:membership_status' AS rule FROM members WHERE membership_status IS NULL
UNION ALL
SELECT 'subscriptions' AS table_name, subscription_id AS row_key, 'not_null:member_id' AS rule FROM subscriptions WHERE member_id IS NULL
UNION ALL
SELECT 'subscriptions' AS table_name, subscription_id AS row_key, 'not_null:plan_id' AS rule FROM subscriptions WHERE plan_id IS NULL
UNION ALL
SELECT 'subscriptions' AS table_name, subscription_id AS row_key, 'not_null:start_date' AS rule FROM subscriptions WHERE start_date IS NULL
UNION ALL
SELECT 'subscriptions' AS table_name, subscription_id AS row_key, 'not_null:end_date' AS rule FROM subscriptions WHERE end_date IS NULL
UNION ALL
SELECT 'subscriptions' AS table_name, subscription_id AS row_key, 'not_null:status' AS rule FROM subscriptions WHERE status IS NULL
UNION ALL
SELECT 'attendance' AS table_name, attendance_id AS row_key, 'not_null:member_id' AS rule FROM attendance WHERE member_id IS NULL
UNION ALL
SELECT 'attendance' AS table_name, attendance_id AS row_key, 'not_null:check_in_date' AS rule FROM attendance WHERE check_in_date IS NULL
UNION ALL
SELECT 'attendance' AS table_name, attendance_id AS row_key, 'not_null:check_in_time' AS rule FROM attendance WHERE check_in_time IS NULL
UNION ALL
SELECT 'attendance' AS table_name, attendance_id AS row_key, 'not_null:status' AS rule FROM attendance WHERE status IS NULL
UNION ALL
SELECT 'alerts' AS table_name, alert_id AS row_key, 'not_null:member_id' AS rule FROM alerts WHERE member_id IS NULL
UNION ALL
SELECT 'alerts' AS table_name, alert_id AS row_key, 'not_null:subscription_id' AS rule FROM alerts WHERE subscription_id IS NULL
UNION ALL
SELECT 'alerts' AS table_name, alert_id AS row_key, 'not_null:alert_type' AS rule FROM alerts WHERE alert_type IS NULL
UNION ALL
SELECT 'alerts' AS table_name, alert_id AS row_key, 'not_null:days_left' AS rule FROM alerts WHERE days_left IS NULL
UNION ALL
SELECT 'alerts' AS table_name, alert_id AS row_key, 'not_null:message' AS rule FROM alerts WHERE message IS NULL
UNION ALL
SELECT 'alerts' AS table_name, alert_id AS row_key, 'not_null:alert_date' AS rule FROM alerts WHERE alert_date IS NULL
UNION ALL
SELECT 'alerts' AS table_name, alert_id AS row_key, 'not_null:is_read' AS rule FROM alerts WHERE is_read IS NULL
UNION ALL
SELECT 'progress' AS table_name, progress_id AS row_key, 'not_null:member_id' AS rule FROM progress WHERE member_id IS NULL
UNION ALL
SELECT 'progress' AS table_name, progress_id AS row_key, 'not_null:recorded_date' AS rule FROM progress WHERE recorded_date IS NULL
UNION ALL
SELECT 'accounts' AS table_name, user_id AS row_key, 'not_null:email' AS rule FROM accounts WHERE email IS NULL
UNION ALL
SELECT 'accounts' AS table_name, user_id AS row_key, 'not_null:role' AS rule FROM accounts WHERE role IS NULL
UNION ALL
SELECT 'plans', plan_id, 'check:status' FROM plans WHERE status NOT IN ('Active', 'Inactive')
UNION ALL
SELECT 'trainers', trainer_id, 'check:status' FROM trainers WHERE status NOT IN ('Active', 'Inactive')
UNION ALL
SELECT 'members', member_id, 'check:gender' FROM members WHERE gender NOT IN ('Male', 'Female', 'Other')
UNION ALL
SELECT 'members', member_id, 'check:membership_status' FROM members WHERE membership_status NOT IN ('Active', 'Expiring Soon', 'Expired', 'Inactive')
UNION ALL
SELECT 'subscriptions', subscription_id, 'check:status' FROM subscriptions WHERE status NOT IN ('Active', 'Expiring Soon', 'Expired', 'Cancelled')
UNION ALL
SELECT 'attendance', attendance_id, 'check:status' FROM attendance WHERE status NOT IN ('Checked In', 'Checked Out')
UNION ALL
SELECT 'alerts', alert_id, 'check:alert_type' FROM alerts WHERE alert_type NOT IN ('Warning', 'Urgent', 'Expired')
UNION ALL
SELECT 'alerts', alert_id, 'check:is_read' FROM alerts WHERE is_read NOT IN (0, 1)
UNION ALL
SELECT 'accounts', user_id, 'check:role' FROM accounts WHERE role NOT IN ('Admin', 'Trainer', 'Member')
UNION ALL
SELECT 'plans', plan_id, 'check:duration_months' FROM plans WHERE NOT (duration_months > 0)
UNION ALL
SELECT 'plans', plan_id, 'check:price' FROM plans WHERE NOT (price >= 0)
UNION ALL
SELECT 'progress', progress_id, 'check:weight_kg' FROM progress WHERE NOT (weight_kg > 0)
UNION ALL
SELECT 'progress', progress_id, 'check:body_fat_pct' FROM progress WHERE NOT (body_fat_pct BETWEEN 0 AND 100)
UNION ALL
SELECT 'subscriptions', subscription_id, 'check:dates' FROM subscriptions WHERE NOT (start_date <= end_date)
