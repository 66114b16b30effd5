-- Alerts of known members: unread first, then fewest days left, then newest.
SELECT a.alert_id, row_number() OVER (ORDER BY a.is_read, a.days_left, a.alert_id DESC) AS position,
       a.member_id, m.full_name AS member_name, m.phone, a.alert_type, a.days_left, a.message, a.alert_date, a.is_read
FROM alerts a JOIN members m ON m.member_id = a.member_id ORDER BY position
