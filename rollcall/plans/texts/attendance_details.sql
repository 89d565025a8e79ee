-- Marks of every student of the schools on the latest school days, with the periods that met.
WITH recent AS (
  SELECT DISTINCT dt FROM (
    SELECT dt FROM calendar WHERE sc = 16 AND ho = '' AND dt <= :run_date ORDER BY dt DESC LIMIT 5)),
entered AS (
  SELECT sc, sn, id, min(ed) AS ed FROM enrollments
  WHERE yr = (SELECT max(yr) FROM enrollments WHERE del = 0)
  GROUP BY sc, sn, id)
SELECT s.sc, s.id, c.dt, a.al,
       a.a0, if(c.bl = '' OR contains(c.bl, '0'), 'X', '') AS d0,
       a.a1, if(c.bl = '' OR contains(c.bl, '1'), 'X', '') AS d1,
       a.a2, if(c.bl = '' OR contains(c.bl, '2'), 'X', '') AS d2,
       a.a3, if(c.bl = '' OR contains(c.bl, '3'), 'X', '') AS d3,
       a.a4, if(c.bl = '' OR contains(c.bl, '4'), 'X', '') AS d4,
       a.a5, if(c.bl = '' OR contains(c.bl, '5'), 'X', '') AS d5,
       a.a6, if(c.bl = '' OR contains(c.bl, '6'), 'X', '') AS d6
FROM students s
JOIN calendar c ON c.sc = s.sc AND c.dt IN (SELECT dt FROM recent)
JOIN entered e ON e.sc = s.sc AND e.sn = s.sn AND c.dt BETWEEN e.ed AND :run_date
LEFT JOIN attendance a ON a.sc = s.sc AND a.sn = s.sn AND a.dy = c.dy
LEFT JOIN absence_codes b ON b.sc = a.sc AND b.cd = a.al
WHERE array_contains(cast(:schools AS array<int>), s.sc)
