WITH stu AS (
  SELECT id, sc, sn, rtrim(ln) AS ln, rtrim(fn) AS fn, bd, gr, rtrim(ad) AS ad, rtrim(cy) AS cy,
         rtrim(st) AS st, rtrim(zc) AS zc, rtrim(tl) AS tl, rtrim(cl) AS cl, rtrim(hl) AS hl,
         rtrim(lf) AS lf, rtrim(pg) AS pg, rtrim(pem) AS pem, rtrim(sem) AS sem, cu,
         rtrim(u11) AS u11, rtrim(tg) AS tg, rtrim(sp) AS sp, ed, ld, da, de, dp, del, dts
  FROM students),
enr AS (SELECT sc, sn, id, yr, ed, ld, del FROM enrollments),
cur AS (SELECT max(yr) AS y FROM enr WHERE del = 0),
cal AS (SELECT sc, dy, dt, rtrim(ho) AS ho, rtrim(bl) AS bl FROM calendar),
att AS (
  SELECT sc, sn, dy, dt, rtrim(al) AS al, rtrim(a0) AS a0, rtrim(a1) AS a1, rtrim(a2) AS a2,
         rtrim(a3) AS a3, rtrim(a4) AS a4, rtrim(a5) AS a5, rtrim(a6) AS a6, del, dts
  FROM attendance),
abs AS (SELECT sc, rtrim(cd) AS cd, rtrim(ti) AS ti, ad, del FROM absence_codes),
last5 AS (
  SELECT dt FROM cal WHERE sc = 16 AND dt <= DATE '2024-02-20' AND ho = '' ORDER BY dt DESC LIMIT 5),
env AS (
  SELECT sc, id, sn, min(ed) AS ed FROM enr WHERE yr = (SELECT y FROM cur) GROUP BY sc, id, sn),
details AS (
  SELECT s.sc, s.id, c.dt, t.al, t.a0,
    CASE WHEN c.bl = '' OR contains(c.bl, '0') THEN 'X' ELSE '' END AS d0, t.a1,
    CASE WHEN c.bl = '' OR contains(c.bl, '1') THEN 'X' ELSE '' END AS d1, t.a2,
    CASE WHEN c.bl = '' OR contains(c.bl, '2') THEN 'X' ELSE '' END AS d2, t.a3,
    CASE WHEN c.bl = '' OR contains(c.bl, '3') THEN 'X' ELSE '' END AS d3, t.a4,
    CASE WHEN c.bl = '' OR contains(c.bl, '4') THEN 'X' ELSE '' END AS d4, t.a5,
    CASE WHEN c.bl = '' OR contains(c.bl, '5') THEN 'X' ELSE '' END AS d5, t.a6,
    CASE WHEN c.bl = '' OR contains(c.bl, '6') THEN 'X' ELSE '' END AS d6
  FROM stu s
  JOIN cal c ON c.sc = s.sc
  JOIN env e ON e.sc = c.sc AND e.sn = s.sn AND c.dt <= DATE '2024-02-20' AND c.dt >= e.ed
  LEFT JOIN att t ON t.sc = s.sc AND t.sn = s.sn AND t.dy = c.dy
  LEFT JOIN abs a ON t.al = a.cd AND t.sc = a.sc
  WHERE c.dt IN (SELECT dt FROM last5) AND s.sc IN (16))
SELECT * FROM details
