-- Transitions of the daily expiry sweep on the reporting date.
WITH m AS (
  SELECT subscription_id, member_id, status AS old_status, end_date - DATE '2026-08-13' AS d,
    CASE WHEN status IN ('Active', 'Expiring Soon') AND end_date - DATE '2026-08-13' < 0 THEN 'Expired'
         WHEN status = 'Active' AND end_date - DATE '2026-08-13' BETWEEN 0 AND 3 THEN 'Urgent'
         WHEN status = 'Active' AND end_date - DATE '2026-08-13' BETWEEN 4 AND 7 THEN 'Warning' END AS alert_type
  FROM subscriptions)
SELECT subscription_id, member_id, old_status,
  CASE WHEN alert_type = 'Expired' THEN 'Expired' ELSE 'Expiring Soon' END AS new_status, alert_type,
  CAST(CASE WHEN alert_type = 'Expired' THEN -1 ELSE d END AS INT) AS days_left,
  NOT EXISTS (SELECT 1 FROM alerts a WHERE a.subscription_id = m.subscription_id AND a.alert_type = m.alert_type) AS alert_created
FROM m WHERE alert_type IS NOT NULL
