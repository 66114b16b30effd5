-- Each member's subscription with the latest start date, ties by highest id.
SELECT member_id, subscription_id, plan_id, trainer_id, start_date, end_date, status
FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY start_date DESC, subscription_id DESC) AS rn
      FROM subscriptions) WHERE rn = 1
