WITH stu AS (
  SELECT id, sc, sn, rtrim(ln) AS ln, rtrim(fn) AS fn, bd, gr, rtrim(ad) AS ad, rtrim(cy) AS cy,
         rtrim(st) AS st, rtrim(zc) AS zc, rtrim(tl) AS tl, rtrim(cl) AS cl, rtrim(hl) AS hl,
         rtrim(lf) AS lf, rtrim(pg) AS pg, rtrim(pem) AS pem, rtrim(sem) AS sem, cu,
         rtrim(u11) AS u11, rtrim(tg) AS tg, rtrim(sp) AS sp, ed, ld, da, de, dp, del, dts
  FROM students),
act AS (
  SELECT * FROM stu
  WHERE del = 0 AND tg = '' AND gr NOT IN (-2, 14, 17, 18) AND sp NOT IN ('K', 'N')
    AND ed <= DATE '2024-02-20' AND sc IN (2, 3, 4, 5, 6, 7, 8, 9, 11, 12, 15, 16, 50, 60, 61, 62)),
con AS (
  SELECT pid, sq, rtrim(nm) AS nm, rtrim(rl) AS rl, rtrim(em) AS em, rtrim(an) AS an,
         rtrim(pc) AS pc, rtrim(lw) AS lw, np, del, dts
  FROM contacts),
elig AS (
  SELECT * FROM con
  WHERE em <> '' AND an IN ('', 'Y') AND (pc = 'Y' OR lw = 'Y') AND del = 0
    AND rl NOT IN ('23', '99') AND np <> 0)
, flags AS (
  SELECT a.sc, a.id,
    EXISTS (SELECT 1 FROM elig e WHERE e.pid = a.id) AS wc,
    EXISTS (SELECT 1 FROM stu s WHERE s.sc = a.sc AND s.id = a.id AND s.pem IS NOT NULL AND s.pem <> '') AS pe
  FROM (SELECT DISTINCT sc, id FROM act) a)
SELECT sc, CAST(count(*) AS BIGINT) AS students,
  CAST(count(*) FILTER (WHERE wc) AS BIGINT) AS with_contact,
  CAST(count(*) FILTER (WHERE NOT wc AND pe) AS BIGINT) AS parent_email_only,
  CAST(count(*) FILTER (WHERE NOT wc AND NOT pe) AS BIGINT) AS unreachable
FROM flags GROUP BY sc
