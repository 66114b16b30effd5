-- Subscriptions ending within 7 days of the reporting date or earlier.
SELECT s.subscription_id, s.member_id, m.full_name AS member_name, m.phone, m.email, p.name AS plan_name,
       t.full_name AS trainer_name, s.start_date, s.end_date,
       CAST(s.end_date - DATE '2026-08-13' AS INT) AS days_remaining, s.status AS subscription_status,
       m.membership_status
FROM subscriptions s JOIN members m ON m.member_id = s.member_id JOIN plans p ON p.plan_id = s.plan_id
LEFT JOIN trainers t ON t.trainer_id = s.trainer_id
WHERE s.end_date <= DATE '2026-08-13' + 7 ORDER BY days_remaining
