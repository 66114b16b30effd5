-- Alerts for subscriptions judged on the date each was inserted.
SELECT subscription_id, member_id,
  CASE WHEN d < 0 THEN 'Expired' WHEN d <= 3 THEN 'Urgent' ELSE 'Warning' END AS alert_type,
  CAST(d AS INT) AS days_left,
  CASE WHEN d < 0 THEN 'Membership for member ID ' || member_id || ' has expired.'
       WHEN d <= 3 THEN 'Urgent: Subscription expires in ' || d || ' days.'
       ELSE 'Warning: Subscription expires in ' || d || ' days.' END AS message,
  c AS alert_date, 0 AS is_read
FROM (SELECT *, CAST(created_at AS DATE) AS c, end_date - CAST(created_at AS DATE) AS d FROM subscriptions) WHERE d <= 7
