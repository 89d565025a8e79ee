WITH enr AS (SELECT sc, sn, id, yr, ed, ld, del FROM enrollments),
cur AS (SELECT max(yr) AS y FROM enr WHERE del = 0)
, sp AS (
  SELECT DISTINCT id, sc, sn, ed FROM enr WHERE del = 0 AND yr = (SELECT y FROM cur) AND ed IS NOT NULL),
o AS (SELECT *, lag(sc) OVER (PARTITION BY id ORDER BY ed, sc, sn) AS from_sc FROM sp)
SELECT id, from_sc, sc AS to_sc, ed AS moved_on FROM o WHERE from_sc IS NOT NULL AND from_sc <> sc
