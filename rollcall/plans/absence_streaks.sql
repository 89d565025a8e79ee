WITH cal AS (SELECT sc, dy, dt, rtrim(ho) AS ho, rtrim(bl) AS bl FROM calendar),
att AS (
  SELECT sc, sn, dy, dt, rtrim(al) AS al, rtrim(a0) AS a0, rtrim(a1) AS a1, rtrim(a2) AS a2,
         rtrim(a3) AS a3, rtrim(a4) AS a4, rtrim(a5) AS a5, rtrim(a6) AS a6, del, dts
  FROM attendance),
abs AS (SELECT sc, rtrim(cd) AS cd, rtrim(ti) AS ti, ad, del FROM absence_codes),
cur_att AS (
  SELECT sc, sn, dy, dt, al, a0, a1, a2, a3, a4, a5, a6, dts FROM (
    SELECT *, row_number() OVER (PARTITION BY sc, sn, dy ORDER BY dts DESC, del ASC,
      al ASC NULLS LAST, a0 ASC NULLS LAST, a1 ASC NULLS LAST, a2 ASC NULLS LAST,
      a3 ASC NULLS LAST, a4 ASC NULLS LAST, a5 ASC NULLS LAST, a6 ASC NULLS LAST) AS rn
    FROM att) WHERE rn = 1 AND del = 0),
absent_days AS (
  SELECT DISTINCT c.sc, c.sn, c.dy, c.dt FROM cur_att c
  WHERE EXISTS (SELECT 1 FROM abs a WHERE a.sc = c.sc AND a.cd = c.al AND a.del = 0 AND a.ad = 0
                AND a.cd <> 'N')),
sdays AS (
  SELECT sc, dt, CAST(row_number() OVER (PARTITION BY sc ORDER BY dt) AS INTEGER) AS idx
  FROM (SELECT DISTINCT sc, dt FROM cal WHERE ho = ''))
, ad AS (
  SELECT DISTINCT a.sc, a.sn, d.dt, d.idx FROM absent_days a JOIN sdays d ON d.sc = a.sc AND d.dt = a.dt),
runs AS (
  SELECT sc, sn, idx - row_number() OVER (PARTITION BY sc, sn ORDER BY idx) AS g, dt FROM ad),
agg AS (SELECT sc, sn, g, CAST(count(*) AS INTEGER) AS longest_streak, min(dt) AS streak_start, max(dt) AS streak_end FROM runs GROUP BY sc, sn, g)
SELECT sc, sn, longest_streak, streak_start, streak_end FROM (
  SELECT *, row_number() OVER (PARTITION BY sc, sn ORDER BY longest_streak DESC, streak_start) AS rn FROM agg) WHERE rn = 1
