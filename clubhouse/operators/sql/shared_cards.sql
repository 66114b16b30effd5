-- Visits with both instants valid, and those that share time with another visit of the member.
WITH v AS (SELECT attendance_id, member_id, check_in_date, check_in_date + CAST(check_in_time AS TIME) AS a, check_out_date + CAST(check_out_time AS TIME) AS b
           FROM (SELECT * FROM attendance WHERE regexp_full_match(check_in_time, '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                                            AND regexp_full_match(check_out_time, '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?'))),
o AS (SELECT * FROM v WHERE a < b AND EXISTS (SELECT 1 FROM v w WHERE w.member_id = v.member_id AND w.attendance_id <> v.attendance_id AND w.a < w.b AND w.a < v.b AND v.a < w.b)),
n AS (SELECT o.member_id, o.attendance_id, count(*) AS inside FROM o JOIN o w ON w.member_id = o.member_id AND w.a <= o.a AND o.a < w.b GROUP BY ALL)
SELECT member_id, count(*) AS overlapping_visits, max(inside) AS most_at_once, min(check_in_date) AS first_date, max(check_in_date) AS last_date
FROM o JOIN n USING (member_id, attendance_id) GROUP BY member_id
