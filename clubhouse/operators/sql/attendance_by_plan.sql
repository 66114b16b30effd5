-- Visits credited to every covering subscription, per plan.
SELECT p.plan_id, p.name AS plan_name, count(*) AS total_visits, count(DISTINCT a.member_id) AS distinct_members_attended
FROM attendance a JOIN subscriptions s ON s.member_id = a.member_id AND a.check_in_date BETWEEN s.start_date AND s.end_date
JOIN plans p ON p.plan_id = s.plan_id
GROUP BY p.plan_id, p.name ORDER BY total_visits DESC, p.plan_id
