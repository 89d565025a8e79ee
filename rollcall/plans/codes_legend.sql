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
  WHERE c.dt IN (SELECT dt FROM last5) AND s.sc IN (16)),
sdm AS (
  SELECT id, dt, sc, al, a1, a2, a3, a4, a5, a6 FROM (
    SELECT *, row_number() OVER (PARTITION BY id, dt ORDER BY sc ASC NULLS LAST, al ASC NULLS LAST,
      a1 ASC NULLS LAST, a2 ASC NULLS LAST, a3 ASC NULLS LAST, a4 ASC NULLS LAST,
      a5 ASC NULLS LAST, a6 ASC NULLS LAST) AS rn
    FROM details) WHERE rn = 1),
slots AS (SELECT CAST(row_number() OVER (ORDER BY dt) AS INTEGER) AS slot, dt FROM last5),
cmap AS (SELECT rtrim(cd) AS cd, rtrim(ti) AS ti, ad, ty FROM code_map),
cmap1 AS (
  SELECT cd, ti, ad, ty FROM (
    SELECT *, row_number() OVER (PARTITION BY cd ORDER BY ti, ad, ty) AS rn FROM cmap) WHERE rn = 1)
, cells AS (
  SELECT m.id, s.slot, v.k, v.code FROM sdm m JOIN slots s ON s.dt = m.dt,
  LATERAL (VALUES (0, m.al), (1, m.a1), (2, m.a2), (3, m.a3), (4, m.a4), (5, m.a5), (6, m.a6)) AS v(k, code)),
labelled AS (
  SELECT c.id, c.slot * 10 + c.k AS pos,
    CASE WHEN m.ti IS NULL THEN c.code ELSE c.code || ' - ' || m.ti END AS label
  FROM cells c LEFT JOIN cmap1 m ON m.cd = c.code
  WHERE c.code IS NOT NULL AND c.code <> ''),
firsts AS (SELECT id, label, min(pos) AS pos FROM labelled GROUP BY id, label),
leg AS (SELECT id, string_agg(label, ', ' ORDER BY pos) AS codes_used FROM firsts GROUP BY id)
SELECT i.id, coalesce(l.codes_used, '') AS codes_used
FROM (SELECT DISTINCT id FROM counts) i LEFT JOIN leg l ON l.id = i.id
