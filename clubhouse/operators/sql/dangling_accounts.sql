-- Accounts whose role and reference do not resolve.
WITH x AS (
  SELECT user_id, role, reference_id,
    CASE WHEN role IN ('Trainer', 'Member') AND reference_id IS NULL THEN 'missing_reference'
         WHEN role = 'Trainer' AND reference_id NOT IN (SELECT trainer_id FROM trainers WHERE trainer_id IS NOT NULL) THEN 'unknown_trainer'
         WHEN role = 'Member' AND reference_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL) THEN 'unknown_member'
         WHEN role = 'Admin' AND reference_id IS NOT NULL THEN 'admin_with_reference'
         WHEN role IS NULL OR role NOT IN ('Admin', 'Trainer', 'Member') THEN 'bad_role' END AS problem
  FROM accounts)
SELECT * FROM x WHERE problem IS NOT NULL
