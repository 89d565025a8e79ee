WITH stu AS (
  SELECT id, sc, sn, rtrim(ln) AS ln, rtrim(fn) AS fn, bd, gr, rtrim(ad) AS ad, rtrim(cy) AS cy,
         rtrim(st) AS st, rtrim(zc) AS zc, rtrim(tl) AS tl, rtrim(cl) AS cl, rtrim(hl) AS hl,
         rtrim(lf) AS lf, rtrim(pg) AS pg, rtrim(pem) AS pem, rtrim(sem) AS sem, cu,
         rtrim(u11) AS u11, rtrim(tg) AS tg, rtrim(sp) AS sp, ed, ld, da, de, dp, del, dts
  FROM students),
att AS (
  SELECT sc, sn, dy, dt, rtrim(al) AS al, rtrim(a0) AS a0, rtrim(a1) AS a1, rtrim(a2) AS a2,
         rtrim(a3) AS a3, rtrim(a4) AS a4, rtrim(a5) AS a5, rtrim(a6) AS a6, del, dts
  FROM attendance)
SELECT sc, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT sn) AS BIGINT) AS orphan_students
FROM att a WHERE del = 0 AND NOT EXISTS (SELECT 1 FROM stu s WHERE s.sc = a.sc AND s.sn = a.sn) GROUP BY sc
