-- Year-to-date all-day absences, class absences and enrolled days of each reportable student.
WITH spells AS (
  SELECT DISTINCT sc, sn, ed, coalesce(ld, :run_date) AS ld
  FROM enrollments
  WHERE del = 0 AND yr = (SELECT max(yr) FROM enrollments WHERE del = 0)
    AND array_contains(cast(:schools AS array<int>), sc)),
days AS (SELECT sc, dy, dt, bl FROM calendar WHERE ho = ''),
counted AS (
  SELECT sc, sn, count(*) AS copies FROM students
  WHERE del = 0 AND tg = '' AND sp NOT IN ('K', 'N') GROUP BY sc, sn),
enrolled AS (
  SELECT s.sc, s.sn, cast(size(collect_set(d.dy)) AS bigint) AS num_days_enr
  FROM spells s JOIN days d ON d.sc = s.sc AND d.dt BETWEEN s.ed AND s.ld
  GROUP BY s.sc, s.sn),
marks AS (
  SELECT sc, sn, dt, period, code FROM attendance
  UNPIVOT (code FOR period IN (al AS `AL`, a1 AS `1`, a2 AS `2`, a3 AS `3`, a4 AS `4`, a5 AS `5`, a6 AS `6`))
  WHERE del = 0),
absent AS (
  SELECT m.sc, m.sn,
         count_if(m.period = 'AL' AND c.cd NOT IN ('N')) AS all_day,
         count_if((d.bl = '' OR contains(d.bl, m.period)) AND c.cd NOT IN ('E', 'M')) AS in_class
  FROM marks m
  JOIN absence_codes c ON c.sc = m.sc AND c.cd = m.code AND c.ad = 0
  JOIN days d ON d.sc = m.sc AND d.dt = m.dt
  JOIN spells s ON s.sc = m.sc AND s.sn = m.sn AND m.dt BETWEEN s.ed AND s.ld
  GROUP BY m.sc, m.sn)
SELECT s.id, s.gr, s.ln, s.fn, s.sn, s.sc, if(s.cl <> '', s.cl, s.hl) AS cl,
       coalesce(a.all_day, 0) * c.copies AS num_all_day_abs,
       coalesce(a.in_class, 0) * c.copies AS num_class_abs,
       e.num_days_enr, s.da, s.de, s.dp
FROM students s
JOIN enrolled e ON e.sc = s.sc AND e.sn = s.sn
JOIN counted c ON c.sc = s.sc AND c.sn = s.sn
LEFT JOIN absent a ON a.sc = s.sc AND a.sn = s.sn
WHERE s.del = 0 AND s.tg = '' AND s.gr NOT IN (-2, 14, 17, 18) AND s.sp NOT IN ('K', 'N')
  AND s.ed <= :run_date AND s.sc IN (2, 3, 4, 5, 6, 7, 8, 9, 11, 12, 15, 16, 50, 60, 61, 62)
