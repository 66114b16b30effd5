-- Covered members at month ends, compared from month to month.
WITH s AS (SELECT * FROM subscriptions WHERE status <> 'Cancelled' AND start_date <= end_date),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', (SELECT min(start_date) FROM s)), DATE '2026-08-14' - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS first),
c AS (SELECT DISTINCT first, member_id FROM m JOIN s ON last_day(first) BETWEEN start_date AND end_date),
o AS (SELECT DISTINCT first, member_id FROM m JOIN s ON first - 1 BETWEEN start_date AND end_date),
b AS (SELECT member_id, min(start_date) AS born FROM s GROUP BY member_id),
j AS (SELECT first, o.member_id IS NOT NULL AS was, c.member_id IS NOT NULL AS is_now, born < first AS before
      FROM c FULL JOIN o USING (first, member_id) JOIN b USING (member_id))
SELECT strftime(first, '%Y-%m') AS month, count(*) FILTER (WHERE was) AS opening, count(*) FILTER (WHERE is_now AND NOT was AND NOT before) AS joined,
       count(*) FILTER (WHERE is_now AND NOT was AND before) AS returned, count(*) FILTER (WHERE was AND NOT is_now) AS lapsed, count(*) FILTER (WHERE is_now) AS closing
FROM m LEFT JOIN j USING (first) GROUP BY first
