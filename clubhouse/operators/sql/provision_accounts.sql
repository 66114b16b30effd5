-- Login roster: admin, trainers, members with an email, first holder of each email only.
WITH c AS (
  SELECT 0 AS grp, CAST(0 AS BIGINT) AS id, 'admin@frontdesk.example' AS email, 'Admin' AS role, CAST(NULL AS BIGINT) AS reference_id
  UNION ALL SELECT 1, trainer_id, email, 'Trainer', trainer_id FROM trainers WHERE email IS NOT NULL AND trim(email) <> ''
  UNION ALL SELECT 2, member_id, email, 'Member', member_id FROM members WHERE email IS NOT NULL AND trim(email) <> ''),
f AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY grp, id) AS k FROM c)
SELECT row_number() OVER (ORDER BY grp, id) AS user_id, email, role, reference_id FROM f WHERE k = 1
