-- Members whose stored status disagrees with their cover on the day.
WITH s AS (SELECT member_id, max(end_date) AS last_end_date FROM subscriptions
           WHERE status <> 'Cancelled' AND start_date <= DATE '2026-08-13' GROUP BY member_id),
m AS (SELECT member_id, membership_status, coalesce(membership_status IN ('Expired', 'Inactive'), false) AS refused, last_end_date,
        coalesce(last_end_date >= DATE '2026-08-13', false) AS covered FROM members LEFT JOIN s USING (member_id))
SELECT member_id, membership_status, CASE WHEN refused THEN 'refused_but_covered' ELSE 'admitted_but_uncovered' END AS problem, last_end_date
FROM m WHERE refused = covered
