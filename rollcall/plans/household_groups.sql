WITH RECURSIVE ids AS (SELECT DISTINCT id FROM students),
raw_links AS (
  SELECT id, lower(regexp_replace(pem, '^\s+|\s+$', '', 'g')) AS email FROM students WHERE del = 0
  UNION ALL
  SELECT pid, lower(regexp_replace(em, '^\s+|\s+$', '', 'g')) FROM contacts WHERE del = 0 AND pid IN (SELECT id FROM ids)),
links AS (SELECT DISTINCT id, email FROM raw_links WHERE (email IS NOT NULL AND length(email) > 0 AND length(email) - length(replace(email, '@', '')) = 1 AND NOT regexp_matches(email, '\s'))),
fam AS (SELECT * FROM links WHERE email IN (SELECT email FROM links GROUP BY email HAVING count(*) <= 50)),
pairs AS (SELECT DISTINCT a.id AS a, b.id AS b FROM fam a JOIN fam b ON a.email = b.email),
reach(id, other) AS (
  SELECT id, id FROM ids
  UNION
  SELECT r.id, p.b FROM reach r JOIN pairs p ON p.a = r.other),
lab AS (SELECT id, min(other) AS household_id FROM reach GROUP BY id),
hh AS (SELECT id, household_id, CAST(count(*) OVER (PARTITION BY household_id) AS BIGINT) AS household_size FROM lab)
SELECT * FROM hh
