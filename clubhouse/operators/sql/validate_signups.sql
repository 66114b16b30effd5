-- Field checks of sign-up requests with the default email domains.
WITH r AS (SELECT seq, body FROM change_requests WHERE kind = 'signup' AND json_valid(body)),
o AS (SELECT seq, body FROM r WHERE json_type(body) = 'OBJECT'),
f AS (SELECT seq,
  regexp_replace(json_extract_string(body, '$.full_name'), '^\s+|\s+$', '', 'g') AS name,
  regexp_replace(json_extract_string(body, '$.phone'), '^\s+|\s+$', '', 'g') AS phone,
  regexp_replace(json_extract_string(body, '$.national_id'), '^\s+|\s+$', '', 'g') AS nid,
  lower(regexp_replace(json_extract_string(body, '$.email'), '^\s+|\s+$', '', 'g')) AS email,
  regexp_replace(json_extract_string(body, '$.date_of_birth'), '^\s+|\s+$', '', 'g') AS dob FROM o),
d AS (SELECT *, CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dob AS DATE) END AS born FROM f),
e AS (SELECT seq, list_filter([
    CASE WHEN name IS NULL OR name = '' THEN 'name' END,
    CASE WHEN NOT coalesce(regexp_full_match(phone, '[0-9]{11}'), false) THEN 'phone' END,
    CASE WHEN NOT coalesce(regexp_full_match(nid, '[0-9]{14}'), false) THEN 'national_id' END,
    CASE WHEN NOT coalesce(ends_with(email, '@gmail.com') OR ends_with(email, '@yahoo.com'), false) THEN 'email' END,
    CASE WHEN born IS NULL OR ((20260813 - (year(born) * 10000 + month(born) * 100 + day(born))) // 10000) < 16 THEN 'age' END
  ], lambda x: x IS NOT NULL) AS errors FROM d)
SELECT seq, errors, errors[1] AS first_error, len(errors) = 0 AS valid FROM e
