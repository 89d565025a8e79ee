WITH enr AS (SELECT sc, sn, id, yr, ed, ld, del FROM enrollments),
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
  FROM spells e JOIN cal c ON c.sc = e.sc AND c.ho = '' AND c.dt >= e.ed AND c.dt <= e.ld),
daily AS (
  SELECT m.sc, m.dt, CAST(count(DISTINCT m.sn) AS BIGINT) AS enrolled,
    CAST(count(DISTINCT CASE WHEN a.sn IS NOT NULL THEN m.sn END) AS BIGINT) AS absent
  FROM memb m LEFT JOIN absent_days a ON a.sc = m.sc AND a.sn = m.sn AND a.dy = m.dy
  GROUP BY m.sc, m.dt)
, stats AS (
  SELECT sc, dt, absent,
    avg(absent) OVER (PARTITION BY sc, isodow(dt)) AS mu,
    stddev_pop(absent) OVER (PARTITION BY sc, isodow(dt)) AS sd
  FROM daily WHERE enrolled > 0)
SELECT sc, dt, absent, (absent - mu) / sd AS z FROM stats WHERE sd > 0 AND abs((absent - mu) / sd) >= 3
