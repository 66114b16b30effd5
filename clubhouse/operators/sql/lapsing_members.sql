-- Members with a live subscription running to the reporting date who stopped coming.
WITH live AS (SELECT member_id, max(end_date) AS live_end_date FROM subscriptions
              WHERE status IN ('Active', 'Expiring Soon') AND end_date >= DATE '2026-08-13' GROUP BY member_id),
     lv AS (SELECT member_id, max(check_in_date) AS last_visit FROM attendance
            WHERE check_in_date <= DATE '2026-08-13' GROUP BY member_id)
SELECT m.member_id, m.full_name AS member_name, m.phone, lv.last_visit,
       CAST(DATE '2026-08-13' - lv.last_visit AS INT) AS days_inactive, live.live_end_date
FROM live JOIN members m ON m.member_id = live.member_id LEFT JOIN lv ON lv.member_id = live.member_id
WHERE lv.last_visit IS NULL OR DATE '2026-08-13' - lv.last_visit >= 14
ORDER BY days_inactive DESC NULLS FIRST, m.member_id
