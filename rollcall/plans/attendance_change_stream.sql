WITH att AS (
  SELECT sc, sn, dy, dt, rtrim(al) AS al, rtrim(a0) AS a0, rtrim(a1) AS a1, rtrim(a2) AS a2,
         rtrim(a3) AS a3, rtrim(a4) AS a4, rtrim(a5) AS a5, rtrim(a6) AS a6, del, dts
  FROM attendance),
cur_att AS (
  SELECT sc, sn, dy, dt, al, a0, a1, a2, a3, a4, a5, a6, dts FROM (
    SELECT *, row_number() OVER (PARTITION BY sc, sn, dy ORDER BY dts DESC, del ASC,
      al ASC NULLS LAST, a0 ASC NULLS LAST, a1 ASC NULLS LAST, a2 ASC NULLS LAST,
      a3 ASC NULLS LAST, a4 ASC NULLS LAST, a5 ASC NULLS LAST, a6 ASC NULLS LAST) AS rn
    FROM att) WHERE rn = 1 AND del = 0)
SELECT * FROM cur_att
