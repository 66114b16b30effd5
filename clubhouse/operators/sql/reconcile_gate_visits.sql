-- Days with desk visits but no gate entry, and the reverse.
WITH d AS (SELECT min(CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS first, max(CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS last FROM door_events),
a AS (SELECT member_id, check_in_date AS date, count(*) AS n FROM attendance, d WHERE check_in_date BETWEEN first AND last GROUP BY ALL),
g AS (SELECT member_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, count(DISTINCT event_id) AS n FROM door_events
      WHERE event_type = 'in' AND member_id IS NOT NULL GROUP BY ALL)
SELECT member_id, date, 'no_gate_entry' AS problem, n AS records FROM a ANTI JOIN g USING (member_id, date)
UNION ALL SELECT member_id, date, 'no_desk_visit', n FROM g ANTI JOIN a USING (member_id, date)
