-- Overlapping pairs of live subscriptions of one member.
SELECT a.member_id, a.subscription_id AS subscription_a, b.subscription_id AS subscription_b,
       CAST(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) + 1 AS INT) AS overlap_days
FROM subscriptions a JOIN subscriptions b ON a.member_id = b.member_id AND a.subscription_id < b.subscription_id
WHERE a.status IN ('Active', 'Expiring Soon') AND b.status IN ('Active', 'Expiring Soon')
  AND a.start_date <= a.end_date AND b.start_date <= b.end_date
  AND greatest(a.start_date, b.start_date) <= least(a.end_date, b.end_date)
