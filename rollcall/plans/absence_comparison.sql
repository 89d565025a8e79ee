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
  SELECT DISTINCT sc, sn, ed, coalesce(ld, DATE '2024-02-20') AS ld
  FROM enr WHERE del = 0 AND yr = (SELECT y FROM cur)),
cal AS (SELECT sc, dy, dt, rtrim(ho) AS ho, rtrim(bl) AS bl FROM calendar),
att AS (
  SELECT sc, sn, dy, dt, rtrim(al) AS al, rtrim(a0) AS a0, rtrim(a1) AS a1, rtrim(a2) AS a2,
         rtrim(a3) AS a3, rtrim(a4) AS a4, rtrim(a5) AS a5, rtrim(a6) AS a6, del, dts
  FROM attendance),
abs AS (SELECT sc, rtrim(cd) AS cd, rtrim(ti) AS ti, ad, del FROM absence_codes),
marks AS (
  SELECT sc, sn, dy, dt, 'AL' AS period, al AS code FROM att WHERE del = 0 AND al IS NOT NULL
  UNION ALL SELECT sc, sn, dy, dt, '1', a1 FROM att WHERE del = 0 AND a1 IS NOT NULL
  UNION ALL SELECT sc, sn, dy, dt, '2', a2 FROM att WHERE del = 0 AND a2 IS NOT NULL
  UNION ALL SELECT sc, sn, dy, dt, '3', a3 FROM att WHERE del = 0 AND a3 IS NOT NULL
  UNION ALL SELECT sc, sn, dy, dt, '4', a4 FROM att WHERE del = 0 AND a4 IS NOT NULL
  UNION ALL SELECT sc, sn, dy, dt, '5', a5 FROM att WHERE del = 0 AND a5 IS NOT NULL
  UNION ALL SELECT sc, sn, dy, dt, '6', a6 FROM att WHERE del = 0 AND a6 IS NOT NULL),
counted AS (
  SELECT s.sc, s.sn, c.dy, c.bl, m.period, a.cd, a.ad
  FROM stu s
  JOIN cal c ON c.sc = s.sc AND c.ho = ''
  JOIN spells e ON e.sc = c.sc AND e.sn = s.sn AND c.dt >= e.ed AND c.dt <= e.ld
  LEFT JOIN marks m ON m.sc = s.sc AND m.sn = s.sn AND m.dt = c.dt
  LEFT JOIN abs a ON a.sc = m.sc AND a.cd = m.code
  WHERE s.del = 0 AND s.tg = '' AND s.sp NOT IN ('K', 'N')),
agg AS (
  SELECT sc, sn,
    CAST(sum(CASE WHEN period = 'AL' AND ad = 0 AND cd NOT IN ('N') THEN 1 ELSE 0 END) AS BIGINT) AS num_all_day_abs,
    CAST(sum(CASE WHEN (contains(bl, period) OR bl = '') AND ad = 0 AND cd NOT IN ('E', 'M') THEN 1 ELSE 0 END) AS BIGINT) AS num_class_abs,
    CAST(count(DISTINCT dy) AS BIGINT) AS num_days_enr
  FROM counted GROUP BY sc, sn),
counts AS (
  SELECT a.id, a.gr, a.ln, a.fn, a.sn, a.sc,
         CASE WHEN a.cl IS NOT NULL AND a.cl <> '' THEN a.cl ELSE a.hl END AS cl,
         g.num_all_day_abs, g.num_class_abs, g.num_days_enr, a.da, a.de, a.dp
  FROM act a JOIN agg g ON a.sc = g.sc AND a.sn = g.sn
  WHERE a.sc IN (16)),
med AS (SELECT CAST(round_even(median(num_all_day_abs), 0) AS BIGINT) AS m FROM counts),
cmp AS (
  SELECT c.sc, c.id, c.ln, c.fn, TRY_CAST(c.cl AS BIGINT) AS cl, c.num_all_day_abs,
    med.m AS num_days_avg_miss,
    CAST(CASE WHEN c.num_all_day_abs >= med.m THEN 100
              ELSE round_even((c.num_all_day_abs / med.m) * 100, 0) END AS INTEGER) AS stumiss_width,
    CAST(CASE WHEN med.m >= c.num_all_day_abs THEN 100
              ELSE round_even((med.m / c.num_all_day_abs) * 100, 0) END AS INTEGER) AS avgmiss_width,
    CASE WHEN c.num_all_day_abs <= greatest(3, med.m) THEN 'greenbar'
         WHEN c.num_all_day_abs <= 2 * greatest(3, med.m) THEN 'yellowbar'
         ELSE 'redbar' END AS abs_graph_bg
  FROM counts c, med)
SELECT * FROM cmp
