-- Directory rows whose name, email and phone joined by spaces contain 'sel', any case.
SELECT m.member_id, s.subscription_id, m.full_name, m.phone, m.email, m.membership_status,
       p.name AS plan_name, t.full_name AS trainer_name
FROM members m LEFT JOIN subscriptions s ON s.member_id = m.member_id AND s.status IN ('Active', 'Expiring Soon')
LEFT JOIN plans p ON p.plan_id = s.plan_id LEFT JOIN trainers t ON t.trainer_id = s.trainer_id
WHERE contains(lower(coalesce(m.full_name, '') || ' ' || coalesce(m.email, '') || ' ' || coalesce(m.phone, '')), 'sel')
