WITH att AS (
  SELECT sc, sn, dy, dt, rtrim(al) AS al, rtrim(a0) AS a0, rtrim(a1) AS a1, rtrim(a2) AS a2,
         rtrim(a3) AS a3, rtrim(a4) AS a4, rtrim(a5) AS a5, rtrim(a6) AS a6, del, dts
  FROM attendance),
marks AS (
  SELECT sc, sn, dy, dt, 'AL' AS period, al AS code FROM att WHERE del = 0 AND al IS NOT NULL
  UNION ALL SELECT sc, sn, dy, dt, '1', a1 FROM att WHERE del = 0 AND a1 IS NOT NULL
  UNION ALL SELECT sc, sn, dy, dt, '2', a2 FROM att WHERE del = 0 AND a2 IS NOT NULL
  UNION ALL SELECT sc, sn, dy, dt, '3', a3 FROM att WHERE del = 0 AND a3 IS NOT NULL
  UNION ALL SELECT sc, sn, dy, dt, '4', a4 FROM att WHERE del = 0 AND a4 IS NOT NULL
  UNION ALL SELECT sc, sn, dy, dt, '5', a5 FROM att WHERE del = 0 AND a5 IS NOT NULL
  UNION ALL SELECT sc, sn, dy, dt, '6', a6 FROM att WHERE del = 0 AND a6 IS NOT NULL)
SELECT sc, sn, dy, dt, period, code FROM marks
