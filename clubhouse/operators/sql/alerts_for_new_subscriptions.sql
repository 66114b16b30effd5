-- One alert per subscription ending within seven days of the reporting date, any status.
SELECT subscription_id, member_id,
  CASE WHEN d < 0 THEN 'Expired' WHEN d <= 3 THEN 'Urgent' ELSE 'Warning' END AS alert_type,
  CAST(d AS INT) AS days_left,
  CASE WHEN d < 0 THEN 'Membership for member ID ' || member_id || ' has expired.'
       WHEN d <= 3 THEN 'Urgent: Subscription expires in ' || d || ' days.'
       ELSE 'Warning: Subscription expires in ' || d || ' days.' END AS message,
  DATE '2026-08-13' AS alert_date, 0 AS is_read
FROM (SELECT *, end_date - DATE '2026-08-13' AS d FROM subscriptions) WHERE d <= 7
