WITH enr AS (SELECT sc, sn, id, yr, ed, ld, del FROM enrollments),
cur AS (SELECT max(yr) AS y FROM enr WHERE del = 0),
spells AS (
  SELECT DISTINCT sc, id, sn, ed, coalesce(ld, DATE '2024-02-20') AS ld
  FROM enr WHERE del = 0 AND yr = (SELECT y FROM cur)),
cal AS (SELECT sc, dy, dt, rtrim(ho) AS ho, rtrim(bl) AS bl FROM calendar)
SELECT e.sc, e.sn, e.id, c.dy, c.dt
FROM spells e JOIN cal c ON c.sc = e.sc AND c.ho = '' AND c.dt >= e.ed AND c.dt <= e.ld
