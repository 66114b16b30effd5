-- Every progress log ranked per member, latest date first.
SELECT member_id, progress_id,
  CAST(row_number() OVER (PARTITION BY member_id ORDER BY recorded_date DESC, progress_id DESC) AS INT) AS position,
  recorded_date, weight_kg, body_fat_pct, notes
FROM progress
