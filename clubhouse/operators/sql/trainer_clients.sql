-- Directory rows per trainer by trainer id.
SELECT s.trainer_id, m.member_id, s.subscription_id, m.full_name, m.phone, m.membership_status,
       p.name AS plan_name, s.end_date
FROM members m JOIN subscriptions s ON s.member_id = m.member_id AND s.status IN ('Active', 'Expiring Soon')
JOIN trainers t ON t.trainer_id = s.trainer_id LEFT JOIN plans p ON p.plan_id = s.plan_id
