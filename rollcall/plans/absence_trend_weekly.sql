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
enr AS (SELECT sc, sn, id, yr, ed, ld, del FROM enrollments),
cur AS (SELECT max(yr) AS y FROM enr WHERE del = 0),
spells AS (
  SELECT DISTINCT sc, id, sn, ed, coalesce(ld, DATE '2024-02-20') AS ld
  FROM enr WHERE del = 0 AND yr = (SELECT y FROM cur)),
cal AS (SELECT sc, dy, dt, rtrim(ho) AS ho, rtrim(bl) AS bl FROM calendar),
att AS (
  SELECT sc, sn, dy, dt, rtrim(al) AS al, rtrim(a0) AS a0, rtrim(a1) AS a1, rtrim(a2) AS a2,
         rtrim(a3) AS a3, rtrim(a4) AS a4, rtrim(a5) AS a5, rtrim(a6) AS a6, del, dts
  FROM attendance),
abs AS (SELECT sc, rtrim(cd) AS cd, rtrim(ti) AS ti, ad, del FROM absence_codes),
cur_att AS (
  SELECT sc, sn, dy, dt, al, a0, a1, a2, a3, a4, a5, a6, dts FROM (
    SELECT *, row_number() OVER (PARTITION BY sc, sn, dy ORDER BY dts DESC, del ASC,
      al ASC NULLS LAST, a0 ASC NULLS LAST, a1 ASC NULLS LAST, a2 ASC NULLS LAST,
      a3 ASC NULLS LAST, a4 ASC NULLS LAST, a5 ASC NULLS LAST, a6 ASC NULLS LAST) AS rn
    FROM att) WHERE rn = 1 AND del = 0),
absent_days AS (
  SELECT DISTINCT c.sc, c.sn, c.dy, c.dt FROM cur_att c
  WHERE EXISTS (SELECT 1 FROM abs a WHERE a.sc = c.sc AND a.cd = c.al AND a.del = 0 AND a.ad = 0
                AND a.cd <> 'N')),
memb AS (
  SELECT DISTINCT e.sc, e.sn, c.dy, c.dt
  FROM spells e JOIN cal c ON c.sc = e.sc AND c.ho = '' AND c.dt >= e.ed AND c.dt <= e.ld)
SELECT m.sc, m.sn, CAST(date_trunc('week', m.dt) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS days,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM absent_days a WHERE a.sc = m.sc AND a.sn = m.sn AND a.dy = m.dy)) AS BIGINT) AS absent_days
FROM memb m WHERE (m.sc, m.sn) IN (SELECT sc, sn FROM act)
GROUP BY ALL
