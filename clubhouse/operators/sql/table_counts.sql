-- Row count of each domain table.
SELECT 'plans' AS table_name, count(*) AS row_count FROM plans
UNION ALL
SELECT 'trainers' AS table_name, count(*) AS row_count FROM trainers
UNION ALL
SELECT 'members' AS table_name, count(*) AS row_count FROM members
UNION ALL
SELECT 'subscriptions' AS table_name, count(*) AS row_count FROM subscriptions
UNION ALL
SELECT 'attendance' AS table_name, count(*) AS row_count FROM attendance
UNION ALL
SELECT 'alerts' AS table_name, count(*) AS row_count FROM alerts
UNION ALL
SELECT 'progress' AS table_name, count(*) AS row_count FROM progress
UNION ALL
SELECT 'accounts' AS table_name, count(*) AS row_count FROM accounts
