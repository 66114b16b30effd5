WITH p AS (SELECT progress_id, member_id, recorded_date, 'weight_kg' AS measure, weight_kg AS v FROM progress WHERE weight_kg > 0 AND isfinite(weight_kg)
           UNION ALL SELECT progress_id, member_id, recorded_date, 'body_fat_pct', body_fat_pct FROM progress WHERE body_fat_pct BETWEEN 0 AND 100),
c AS (SELECT DISTINCT s.trainer_id, p.* FROM p JOIN subscriptions s ON s.member_id = p.member_id AND recorded_date BETWEEN start_date AND end_date AND s.status <> 'Cancelled'),
d AS (SELECT trainer_id, measure, member_id, arg_max(v, (recorded_date, progress_id)) - arg_min(v, (recorded_date, progress_id)) AS change
      FROM c GROUP BY ALL HAVING count(DISTINCT recorded_date) > 1)
SELECT d.trainer_id, measure, full_name AS trainer_name, count(*) AS clients, round(sum(change), 1) AS total_change, round(sum(change), 1) / count(*) AS mean_change
FROM d LEFT JOIN trainers t ON t.trainer_id = d.trainer_id WHERE d.trainer_id IS NULL OR t.trainer_id IS NOT NULL GROUP BY ALL
