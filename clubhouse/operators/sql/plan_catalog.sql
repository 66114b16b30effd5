-- All plans, cheapest first.
SELECT plan_id, CAST(row_number() OVER (ORDER BY price, plan_id) AS INT) AS position, name, duration_months,
       price, description, status
FROM plans ORDER BY position
