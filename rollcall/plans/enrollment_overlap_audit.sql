WITH enr AS (SELECT sc, sn, id, yr, ed, ld, del FROM enrollments),
cur AS (SELECT max(yr) AS y FROM enr WHERE del = 0)
, sp AS (
  SELECT sc, sn, ed, coalesce(ld, DATE '2024-02-20') AS ld, row_number() OVER () AS rid
  FROM enr WHERE del = 0 AND yr = (SELECT y FROM cur) AND ed IS NOT NULL),
pairs AS (
  SELECT a.sc, a.sn, greatest(a.ed, b.ed) AS s, least(a.ld, b.ld) AS e
  FROM sp a JOIN sp b ON a.sc = b.sc AND a.sn = b.sn AND a.rid < b.rid)
SELECT sc, sn, (SELECT CAST(count(*) AS BIGINT) FROM sp x WHERE x.sc = p.sc AND x.sn = p.sn) AS spells, min(s) AS first_overlap
FROM pairs p WHERE s <= e GROUP BY sc, sn
