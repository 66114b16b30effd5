-- Each account's scope per resource.
WITH r AS (SELECT unnest(['directory', 'profiles', 'occupancy', 'day_log', 'plans', 'trainers', 'alerts', 'reports']) AS resource),
a AS (SELECT user_id, role, reference_id, reference_id IN (SELECT member_id FROM members WHERE member_id IS NOT NULL) AS known
      FROM accounts)
SELECT a.user_id, r.resource,
  CASE WHEN role = 'Admin' THEN 'all'
       WHEN role = 'Trainer' AND resource IN ('directory', 'profiles', 'occupancy', 'day_log', 'plans', 'trainers') THEN 'all'
       WHEN role = 'Member' AND resource = 'profiles' AND coalesce(known, false) THEN 'own'
       WHEN role = 'Member' AND resource IN ('plans', 'trainers') THEN 'all'
       ELSE 'none' END AS scope,
  CASE WHEN role = 'Member' AND resource = 'profiles' AND coalesce(known, false) THEN reference_id END AS own_member_id
FROM a, r
