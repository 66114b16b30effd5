-- First and latest logged weight per member with two or more weighed logs.
WITH p AS (SELECT * FROM progress WHERE weight_kg IS NOT NULL),
     g AS (SELECT member_id, count(*) AS logs,
             arg_min(struct_pack(d := recorded_date, w := weight_kg), struct_pack(d := recorded_date, i := progress_id)) AS f,
             arg_max(struct_pack(d := recorded_date, w := weight_kg), struct_pack(d := recorded_date, i := progress_id)) AS l
           FROM p GROUP BY member_id)
SELECT member_id, f.d AS first_date, f.w AS first_weight, l.d AS latest_date, l.w AS latest_weight,
       round(l.w - f.w, 1) AS change_kg, logs
FROM g WHERE logs >= 2
