WITH enr AS (SELECT sc, sn, id, yr, ed, ld, del FROM enrollments),
cur AS (SELECT max(yr) AS y FROM enr WHERE del = 0)
SELECT sc, id, sn, min(ed) AS ed, CASE WHEN count(*) = count(ld) THEN max(ld) END AS ld
FROM enr WHERE yr = (SELECT y FROM cur) GROUP BY sc, id, sn
