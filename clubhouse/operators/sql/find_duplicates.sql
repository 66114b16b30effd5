-- Repeated values of key and unique columns.
SELECT 'plans' AS table_name, 'plan_id' AS column_name, CAST(plan_id AS VARCHAR) AS value, count(*) AS occurrences FROM plans WHERE plan_id IS NOT NULL GROUP BY plan_id HAVING count(*) > 1
UNION ALL
SELECT 'plans' AS table_name, 'name' AS column_name, CAST(name AS VARCHAR) AS value, count(*) AS occurrences FROM plans WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'trainers' AS table_name, 'trainer_id' AS column_name, CAST(trainer_id AS VARCHAR) AS value, count(*) AS occurrences FROM trainers WHERE trainer_id IS NOT NULL GROUP BY trainer_id HAVING count(*) > 1
UNION ALL
SELECT 'trainers' AS table_name, 'phone' AS column_name, CAST(phone AS VARCHAR) AS value, count(*) AS occurrences FROM trainers WHERE phone IS NOT NULL GROUP BY phone HAVING count(*) > 1
UNION ALL
SELECT 'trainers' AS table_name, 'email' AS column_name, CAST(email AS VARCHAR) AS value, count(*) AS occurrences FROM trainers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'members' AS table_name, 'member_id' AS column_name, CAST(member_id AS VARCHAR) AS value, count(*) AS occurrences FROM members WHERE member_id IS NOT NULL GROUP BY member_id HAVING count(*) > 1
UNION ALL
SELECT 'members' AS table_name, 'phone' AS column_name, CAST(phone AS VARCHAR) AS value, count(*) AS occurrences FROM members WHERE phone IS NOT NULL GROUP BY phone HAVING count(*) > 1
UNION ALL
SELECT 'members' AS table_name, 'email' AS column_name, CAST(email AS VARCHAR) AS value, count(*) AS occurrences FROM members WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'subscriptions' AS table_name, 'subscription_id' AS column_name, CAST(subscription_id AS VARCHAR) AS value, count(*) AS occurrences FROM subscriptions WHERE subscription_id IS NOT NULL GROUP BY subscription_id HAVING count(*) > 1
UNION ALL
SELECT 'attendance' AS table_name, 'attendance_id' AS column_name, CAST(attendance_id AS VARCHAR) AS value, count(*) AS occurrences FROM attendance WHERE attendance_id IS NOT NULL GROUP BY attendance_id HAVING count(*) > 1
UNION ALL
SELECT 'alerts' AS table_name, 'alert_id' AS column_name, CAST(alert_id AS VARCHAR) AS value, count(*) AS occurrences FROM alerts WHERE alert_id IS NOT NULL GROUP BY alert_id HAVING count(*) > 1
UNION ALL
SELECT 'progress' AS table_name, 'progress_id' AS column_name, CAST(progress_id AS VARCHAR) AS value, count(*) AS occurrences FROM progress WHERE progress_id IS NOT NULL GROUP BY progress_id HAVING count(*) > 1
UNION ALL
SELECT 'accounts' AS table_name, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value, count(*) AS occurrences FROM accounts WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'accounts' AS table_name, 'email' AS column_name, CAST(email AS VARCHAR) AS value, count(*) AS occurrences FROM accounts WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
