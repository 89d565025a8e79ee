WITH sends AS (
  SELECT c.run_date, r.sc
  FROM (SELECT DISTINCT dt AS run_date, isodow(dt) AS wd FROM calendar WHERE sc = 16 AND dt <= DATE '2024-03-08') c
  JOIN (VALUES (2, 16), (3, 2), (3, 3), (3, 4), (3, 5), (3, 6), (3, 7), (3, 8), (3, 9), (4, 11), (4, 12)) r(wd, sc)
    ON r.wd = c.wd),
cur AS (SELECT max(yr) AS y FROM enrollments WHERE del = 0),
spells AS (SELECT DISTINCT sc, sn, ed, ld FROM enrollments WHERE del = 0 AND yr = (SELECT y FROM cur)),
members AS (
  SELECT DISTINCT e.sc, e.sn, c.dy, c.dt
  FROM spells e JOIN calendar c ON c.sc = e.sc AND rtrim(c.ho) = '' AND c.dt >= e.ed AND (e.ld IS NULL OR c.dt <= e.ld)),
who AS (
  SELECT DISTINCT s.run_date, s.sc, t.sn, t.id
  FROM sends s JOIN students t ON t.sc = s.sc AND t.ed <= s.run_date
  WHERE t.del = 0 AND rtrim(t.tg) = '' AND t.gr NOT IN (-2, 14, 17, 18) AND rtrim(t.sp) NOT IN ('K', 'N')
    AND EXISTS (SELECT 1 FROM members m WHERE m.sc = t.sc AND m.sn = t.sn AND m.dt <= s.run_date)),
att AS (SELECT * REPLACE (rtrim(al) AS al, rtrim(a0) AS a0, rtrim(a1) AS a1, rtrim(a2) AS a2, rtrim(a3) AS a3,
                          rtrim(a4) AS a4, rtrim(a5) AS a5, rtrim(a6) AS a6) FROM attendance),
chosen AS (
  SELECT d.run_date, a.sc, a.sn, a.dy, a.al, a.del,
         row_number() OVER (PARTITION BY d.run_date, a.sc, a.sn, a.dy
                            ORDER BY a.dts DESC, a.del, a.al NULLS LAST, a.a0 NULLS LAST, a.a1 NULLS LAST, a.a2 NULLS LAST,
                                     a.a3 NULLS LAST, a.a4 NULLS LAST, a.a5 NULLS LAST, a.a6 NULLS LAST) AS rn
  FROM att a JOIN (SELECT DISTINCT run_date FROM sends UNION ALL SELECT NULL) d
    ON d.run_date IS NULL OR CAST(a.dts AS DATE) <= d.run_date),
absent AS (
  SELECT c.run_date, c.sc, c.sn, c.dy FROM chosen c
  WHERE c.rn = 1 AND c.del = 0 AND EXISTS (
    SELECT 1 FROM absence_codes b WHERE b.sc = c.sc AND rtrim(b.cd) = c.al AND b.del = 0 AND b.ad = 0 AND rtrim(b.cd) <> 'N')),
counted AS (
  SELECT w.run_date, w.sc, w.sn, w.id,
         (SELECT count(DISTINCT m.dy) FROM members m JOIN absent a ON a.sc = m.sc AND a.sn = m.sn AND a.dy = m.dy
          WHERE m.sc = w.sc AND m.sn = w.sn AND m.dt <= w.run_date AND a.run_date = w.run_date) AS absences_then,
         (SELECT count(DISTINCT m.dy) FROM members m JOIN absent a ON a.sc = m.sc AND a.sn = m.sn AND a.dy = m.dy
          WHERE m.sc = w.sc AND m.sn = w.sn AND m.dt <= w.run_date AND a.run_date IS NULL) AS absences_now
  FROM who w),
bases AS (
  SELECT run_date, greatest(3, round_even(median(absences_then), 0)) AS b_then, greatest(3, round_even(median(absences_now), 0)) AS b_now
  FROM counted GROUP BY run_date),
banded AS (
  SELECT run_date, sc, sn, id, absences_then, absences_now,
         CASE WHEN absences_then <= b_then THEN 'greenbar' WHEN absences_then <= 2 * b_then THEN 'yellowbar' ELSE 'redbar' END AS band_then,
         CASE WHEN absences_now <= b_now THEN 'greenbar' WHEN absences_now <= 2 * b_now THEN 'yellowbar' ELSE 'redbar' END AS band_now
  FROM counted JOIN bases USING (run_date))
SELECT * FROM banded WHERE absences_then <> absences_now OR band_then <> band_now
