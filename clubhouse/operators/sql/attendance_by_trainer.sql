-- Lifetime visits of members with an Active subscription per trainer, zeros included.
WITH v AS (SELECT member_id, count(*) AS n FROM attendance GROUP BY member_id),
     s AS (SELECT s.trainer_id, s.member_id, coalesce(v.n, 0) AS n FROM subscriptions s
           LEFT JOIN v ON v.member_id = s.member_id WHERE s.status = 'Active')
SELECT t.trainer_id, t.full_name AS trainer_name,
       CAST(coalesce(sum(s.n), 0) AS BIGINT) AS total_visits_by_assigned_members,
       count(DISTINCT s.member_id) AS assigned_member_count
FROM trainers t LEFT JOIN s ON s.trainer_id = t.trainer_id
GROUP BY t.trainer_id, t.full_name ORDER BY total_visits_by_assigned_members DESC, t.trainer_id
