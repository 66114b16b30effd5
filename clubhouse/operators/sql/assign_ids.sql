-- Consecutive ids above the largest visit id, in arrival order of the requests.
SELECT seq, (SELECT max(attendance_id) FROM attendance) + row_number() OVER (ORDER BY seq) AS new_id FROM change_requests
