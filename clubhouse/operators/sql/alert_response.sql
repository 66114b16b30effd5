WITH a AS (SELECT a.*, s.member_id AS holder, (SELECT min(b.alert_date) FROM alerts b WHERE b.subscription_id = a.subscription_id AND b.alert_date > a.alert_date) AS next_date
           FROM alerts a JOIN subscriptions s USING (subscription_id) WHERE a.alert_date <= DATE '2026-08-13' - 30),
r AS (SELECT a.alert_id, min(CAST(s.created_at AS DATE)) AS answer FROM a JOIN subscriptions s ON s.member_id = a.holder AND s.subscription_id <> a.subscription_id
      AND CAST(s.created_at AS DATE) BETWEEN a.alert_date AND a.alert_date + 30 AND (next_date IS NULL OR CAST(s.created_at AS DATE) < next_date) GROUP BY a.alert_id)
SELECT strftime(alert_date, '%Y-%m') AS month, alert_type, count(*) AS alerts, count(answer) AS answered, count(answer) / count(*) AS answer_rate,
       avg(answer - alert_date) AS mean_days
FROM a LEFT JOIN r USING (alert_id) GROUP BY ALL
