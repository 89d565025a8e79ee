WITH att AS (
  SELECT sc, sn, dy, dt, rtrim(al) AS al, rtrim(a0) AS a0, rtrim(a1) AS a1, rtrim(a2) AS a2,
         rtrim(a3) AS a3, rtrim(a4) AS a4, rtrim(a5) AS a5, rtrim(a6) AS a6, del, dts
  FROM attendance)
, live AS (SELECT * FROM att WHERE del = 0),
v AS (SELECT sc, sn, dy, count(*) AS versions FROM (
        SELECT DISTINCT sc, sn, dy, al, a0, a1, a2, a3, a4, a5, a6 FROM live) GROUP BY sc, sn, dy)
SELECT v.sc, v.sn, v.dy, CAST(v.versions AS BIGINT) AS versions, min(l.dts) AS first_dts, max(l.dts) AS last_dts
FROM v JOIN live l ON l.sc = v.sc AND l.sn = v.sn AND l.dy = v.dy
WHERE v.versions >= 2 GROUP BY v.sc, v.sn, v.dy, v.versions
