WITH dates AS (SELECT DISTINCT dt FROM calendar WHERE sc = 16),
routes AS (SELECT * FROM (VALUES (1, 16, 'secondary'), (2, 2, 'elementary'), (2, 3, 'elementary'),
  (2, 4, 'elementary'), (2, 5, 'elementary'), (2, 6, 'elementary'), (2, 7, 'elementary'),
  (2, 8, 'elementary'), (2, 9, 'elementary'), (3, 11, 'secondary'), (3, 12, 'secondary')) AS r(wd, sc, layout))
SELECT d.dt AS run_date, CAST(r.sc AS INTEGER) AS sc, r.layout FROM dates d JOIN routes r ON r.wd = isodow(d.dt) - 1
UNION ALL
SELECT d.dt, CAST(16 AS INTEGER), 'secondary' FROM dates d WHERE isodow(d.dt) - 1 NOT IN (1, 2, 3)
