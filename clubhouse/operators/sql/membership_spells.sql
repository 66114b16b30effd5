-- Continuous membership spells from non-cancelled subscriptions.
WITH s AS (SELECT member_id, subscription_id, start_date, end_date FROM subscriptions
           WHERE status <> 'Cancelled' AND start_date <= end_date),
p AS (SELECT *, max(end_date) OVER (PARTITION BY member_id ORDER BY start_date, subscription_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM s),
g AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR start_date > prev_end + 1 THEN 1 ELSE 0 END)
                OVER (PARTITION BY member_id ORDER BY start_date, subscription_id ROWS UNBOUNDED PRECEDING) AS spell FROM p)
SELECT member_id, min(start_date) AS spell_start, max(end_date) AS spell_end, count(*) AS subscriptions,
       CAST(max(end_date) - min(start_date) + 1 AS INT) AS days_covered
FROM g GROUP BY member_id, spell
