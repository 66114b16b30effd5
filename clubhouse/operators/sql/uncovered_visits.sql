-- Visits on dates no non-cancelled subscription of the member covers.
SELECT a.attendance_id, a.member_id, a.check_in_date,
  (SELECT max(s.end_date) FROM subscriptions s WHERE s.member_id = a.member_id AND s.status <> 'Cancelled'
     AND s.end_date < a.check_in_date) AS last_end_date,
  CAST(a.check_in_date - (SELECT max(s.end_date) FROM subscriptions s WHERE s.member_id = a.member_id
     AND s.status <> 'Cancelled' AND s.end_date < a.check_in_date) AS INT) AS days_since_end
FROM attendance a
WHERE NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.member_id = a.member_id AND s.status <> 'Cancelled'
                  AND a.check_in_date BETWEEN s.start_date AND s.end_date)
