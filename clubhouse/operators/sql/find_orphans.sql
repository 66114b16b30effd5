-- Non-null foreign keys with no parent row.
SELECT 'subscriptions' AS child_table, subscription_id AS child_key, 'member_id' AS fk_column, member_id AS fk_value FROM subscriptions WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
UNION ALL
SELECT 'subscriptions' AS child_table, subscription_id AS child_key, 'plan_id' AS fk_column, plan_id AS fk_value FROM subscriptions WHERE plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM plans WHERE plan_id IS NOT NULL)
UNION ALL
SELECT 'subscriptions' AS child_table, subscription_id AS child_key, 'trainer_id' AS fk_column, trainer_id AS fk_value FROM subscriptions WHERE trainer_id IS NOT NULL AND trainer_id NOT IN (SELECT trainer_id FROM trainers WHERE trainer_id IS NOT NULL)
UNION ALL
SELECT 'attendance' AS child_table, attendance_id AS child_key, 'member_id' AS fk_column, member_id AS fk_value FROM attendance WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
UNION ALL
SELECT 'alerts' AS child_table, alert_id AS child_key, 'member_id' AS fk_column, member_id AS fk_value FROM alerts WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
UNION ALL
SELECT 'alerts' AS child_table, alert_id AS child_key, 'subscription_id' AS fk_column, subscription_id AS fk_value FROM alerts WHERE subscription_id IS NOT NULL AND subscription_id NOT IN (SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL)
UNION ALL
SELECT 'progress' AS child_table, progress_id AS child_key, 'member_id' AS fk_column, member_id AS fk_value FROM progress WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
