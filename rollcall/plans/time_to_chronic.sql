WITH spells AS (
  SELECT DISTINCT sc, sn, ed, coalesce(ld, DATE '2024-02-20') AS ld FROM enrollments
  WHERE del = 0 AND yr = (SELECT max(yr) FROM enrollments WHERE del = 0)),
members AS (
  SELECT DISTINCT e.sc, e.sn, c.dy, c.dt FROM spells e
  JOIN calendar c ON c.sc = e.sc AND rtrim(c.ho) = '' AND c.dt BETWEEN e.ed AND e.ld AND c.dt <= DATE '2024-02-20'),
latest AS (
  SELECT sc, sn, dy, rtrim(al) AS al, del,
         row_number() OVER (PARTITION BY sc, sn, dy ORDER BY dts DESC, del, rtrim(al) NULLS LAST) AS rn
  FROM attendance),
absent AS (
  SELECT l.sc, l.sn, l.dy FROM latest l
  WHERE rn = 1 AND del = 0 AND EXISTS (
    SELECT 1 FROM absence_codes b WHERE b.sc = l.sc AND rtrim(b.cd) = l.al AND b.del = 0 AND b.ad = 0 AND rtrim(b.cd) <> 'N')),
course AS (
  SELECT m.sc, m.sn, row_number() OVER w AS t, sum(CASE WHEN a.dy IS NULL THEN 0 ELSE 1 END) OVER w AS missed
  FROM members m LEFT JOIN absent a ON a.sc = m.sc AND a.sn = m.sn AND a.dy = m.dy
  WINDOW w AS (PARTITION BY m.sc, m.sn ORDER BY m.dt, m.dy ROWS UNBOUNDED PRECEDING)),
ends AS (
  SELECT sc, sn, max(t) AS n, min(CASE WHEN t >= 20 AND 10 * missed >= t THEN t END) AS chronic FROM course GROUP BY sc, sn),
steps AS (SELECT sc, chronic AS t, count(*) AS became_chronic FROM ends WHERE chronic IS NOT NULL GROUP BY sc, chronic),
risks AS (
  SELECT s.sc, s.t, s.became_chronic,
         (SELECT count(*) FROM ends e WHERE e.sc = s.sc AND coalesce(e.chronic, e.n) >= s.t) AS at_risk
  FROM steps s)
SELECT sc, CAST(t AS INTEGER) AS t, at_risk, became_chronic,
       product(1 - became_chronic / at_risk) OVER (PARTITION BY sc ORDER BY t ROWS UNBOUNDED PRECEDING) AS share_below
FROM risks
