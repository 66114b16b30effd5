-- Top 10 members by lifetime visits, ties by member id.
WITH c AS (SELECT m.member_id, m.full_name AS member_name, count(*) AS total_visits
           FROM attendance a JOIN members m ON m.member_id = a.member_id GROUP BY m.member_id, m.full_name)
SELECT CAST(row_number() OVER (ORDER BY total_visits DESC, member_id) AS INT) AS rank, member_id, member_name, total_visits
FROM c ORDER BY total_visits DESC, member_id LIMIT 10
