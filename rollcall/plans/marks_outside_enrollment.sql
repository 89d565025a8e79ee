WITH stu AS (
  SELECT id, sc, sn, rtrim(ln) AS ln, rtrim(fn) AS fn, bd, gr, rtrim(ad) AS ad, rtrim(cy) AS cy,
         rtrim(st) AS st, rtrim(zc) AS zc, rtrim(tl) AS tl, rtrim(cl) AS cl, rtrim(hl) AS hl,
         rtrim(lf) AS lf, rtrim(pg) AS pg, rtrim(pem) AS pem, rtrim(sem) AS sem, cu,
         rtrim(u11) AS u11, rtrim(tg) AS tg, rtrim(sp) AS sp, ed, ld, da, de, dp, del, dts
  FROM students),
enr AS (SELECT sc, sn, id, yr, ed, ld, del FROM enrollments),
cur AS (SELECT max(yr) AS y FROM enr WHERE del = 0),
spells AS (
  SELECT DISTINCT sc, id, sn, ed, coalesce(ld, DATE '2024-03-29') AS ld
  FROM enr WHERE del = 0 AND yr = (SELECT y FROM cur)),
cal AS (SELECT sc, dy, dt, rtrim(ho) AS ho, rtrim(bl) AS bl FROM calendar),
att AS (
  SELECT sc, sn, dy, dt, rtrim(al) AS al, rtrim(a0) AS a0, rtrim(a1) AS a1, rtrim(a2) AS a2,
         rtrim(a3) AS a3, rtrim(a4) AS a4, rtrim(a5) AS a5, rtrim(a6) AS a6, del, dts
  FROM attendance)
, marked AS (
  SELECT sc, sn, dy, dt FROM att WHERE del = 0 AND (
    (al IS NOT NULL AND al <> '') OR (a0 IS NOT NULL AND a0 <> '') OR (a1 IS NOT NULL AND a1 <> '')
    OR (a2 IS NOT NULL AND a2 <> '') OR (a3 IS NOT NULL AND a3 <> '') OR (a4 IS NOT NULL AND a4 <> '')
    OR (a5 IS NOT NULL AND a5 <> '') OR (a6 IS NOT NULL AND a6 <> ''))),
r AS (
  SELECT m.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM stu s WHERE s.sc = m.sc AND s.sn = m.sn) THEN 'no_student'
    WHEN NOT EXISTS (SELECT 1 FROM cal c WHERE c.sc = m.sc AND c.dt = m.dt AND c.ho = '') THEN 'not_school_day'
    WHEN NOT EXISTS (SELECT 1 FROM spells e JOIN cal c ON c.sc = e.sc AND c.ho = '' AND c.dt >= e.ed AND c.dt <= e.ld
                     WHERE e.sc = m.sc AND e.sn = m.sn AND c.dt = m.dt) THEN 'not_enrolled'
    END AS reason
  FROM marked m)
SELECT sc, sn, dy, dt, reason FROM r WHERE reason IS NOT NULL
