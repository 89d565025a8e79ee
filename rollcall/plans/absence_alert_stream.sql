WITH att AS (
  SELECT sc, sn, dy, dt, rtrim(al) AS al, rtrim(a0) AS a0, rtrim(a1) AS a1, rtrim(a2) AS a2,
         rtrim(a3) AS a3, rtrim(a4) AS a4, rtrim(a5) AS a5, rtrim(a6) AS a6, del, dts
  FROM attendance),
abs AS (SELECT sc, rtrim(cd) AS cd, rtrim(ti) AS ti, ad, del FROM absence_codes)
, v AS (
  SELECT a.*, EXISTS (SELECT 1 FROM abs d WHERE d.sc = a.sc AND d.cd = a.al AND d.del = 0 AND d.ad = 0 AND d.cd <> 'N') AS absent_code
  FROM att a),
times AS (SELECT DISTINCT sc, sn, dts AS t FROM v),
state AS (
  SELECT t.sc, t.sn, t.t, v.dy, v.del, v.absent_code,
    row_number() OVER (PARTITION BY t.sc, t.sn, t.t, v.dy ORDER BY v.dts DESC, v.del ASC,
      v.al ASC NULLS LAST, v.a0 ASC NULLS LAST, v.a1 ASC NULLS LAST, v.a2 ASC NULLS LAST,
      v.a3 ASC NULLS LAST, v.a4 ASC NULLS LAST, v.a5 ASC NULLS LAST, v.a6 ASC NULLS LAST) AS rn
  FROM times t JOIN v ON v.sc = t.sc AND v.sn = t.sn AND v.dts <= t.t),
counts AS (SELECT sc, sn, t, count(*) FILTER (WHERE del = 0 AND absent_code) AS n FROM state WHERE rn = 1 GROUP BY sc, sn, t),
k AS (SELECT * FROM (VALUES (3), (5), (10)) AS k(threshold))
SELECT c.sc, c.sn, CAST(k.threshold AS INTEGER) AS threshold, min(c.t) AS reached_at
FROM counts c JOIN k ON c.n >= k.threshold GROUP BY c.sc, c.sn, k.threshold
