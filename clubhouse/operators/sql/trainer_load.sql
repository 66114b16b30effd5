-- Trainers with their count of Active subscriptions.
SELECT t.trainer_id, t.full_name, t.phone, t.email, t.specialization, t.hire_date, t.status,
  (SELECT count(*) FROM subscriptions s WHERE s.trainer_id = t.trainer_id AND s.status = 'Active') AS active_members_count
FROM trainers t ORDER BY t.trainer_id
