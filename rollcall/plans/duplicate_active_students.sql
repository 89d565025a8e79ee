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
sch AS (SELECT cd, rtrim(nm) AS nm FROM schools),
tch AS (SELECT sc, tn, rtrim(te) AS te FROM staff),
cv AS (SELECT rtrim(tc) AS tc, rtrim(fc) AS fc, rtrim(cd) AS cd, rtrim(de) AS de FROM code_values),
ros AS (
  SELECT a.*, s.nm, CASE WHEN a.gr >= 6 THEN t.te ELSE '' END AS counselor, v.de AS ell
  FROM act a
  LEFT JOIN sch s ON a.sc = s.cd
  LEFT JOIN tch t ON a.cu = t.tn AND a.sc = t.sc
  LEFT JOIN cv v ON v.tc = 'STU' AND v.fc = 'LF' AND v.cd = a.lf)
SELECT id, CAST(count(*) AS BIGINT) AS n_rows, list_sort(list_distinct(list(sc))) AS schools
FROM ros GROUP BY id HAVING count(*) >= 2
