-- Subscription and alert type pairs held by two or more alerts.
SELECT subscription_id, alert_type, count(*) AS alert_count, min(alert_id) AS first_alert_id,
       max(alert_id) AS last_alert_id, count(*) FILTER (WHERE is_read = 0) AS unread_count
FROM alerts GROUP BY subscription_id, alert_type HAVING count(*) >= 2
