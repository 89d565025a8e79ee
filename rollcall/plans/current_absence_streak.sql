WITH stu AS (
  SELECT id, sc, sn, rtrim(ln) AS ln, rtrim(fn) AS fn, bd, gr, rtrim(ad) AS ad, rtrim(cy) AS cy,
         rtrim(st) AS st, rtrim(zc) AS zc, rtrim(tl) AS tl, rtrim(cl) AS cl, rtrim(hl) AS hl,
         rtrim(lf) AS lf, rtrim(pg) AS pg, rtrim(pem) AS pem, rtrim(sem) AS sem, cu,
         rtrim(u11) AS u11, rtrim(tg) AS tg, rtrim(sp) AS sp, ed, ld, da, de, dp, del, dts
  FROM students),
act AS (
  SELECT * FROM stu
  WHERE del = 0 AND tg = '' AND gr NOT IN (-2, 14, 17, 18) AND sp NOT IN ('K', 'N')
    AND ed <= DATE '2024-02-20' AND sc IN (2, 3, 4, 5, 6, 7, 8, 9, 11, 12, 15, 16, 50, 60, 61, 62)),
cal AS (SELECT sc, dy, dt, rtrim(ho) AS ho, rtrim(bl) AS bl FROM calendar),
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
, lastd AS (SELECT sc, max(idx) AS last_idx FROM sdays WHERE dt <= DATE '2024-02-20' GROUP BY sc),
ad AS (SELECT DISTINCT a.sc, a.sn, d.idx FROM absent_days a JOIN sdays d ON d.sc = a.sc AND d.dt = a.dt),
st AS (
  SELECT s.sc, s.sn, s.id, l.last_idx,
    (SELECT max(d.idx) FROM sdays d WHERE d.sc = s.sc AND d.idx <= l.last_idx
       AND NOT EXISTS (SELECT 1 FROM ad WHERE ad.sc = s.sc AND ad.sn = s.sn AND ad.idx = d.idx)) AS last_present
  FROM (SELECT DISTINCT sc, sn, id FROM act) s JOIN lastd l ON l.sc = s.sc)
SELECT sc, sn, id, CAST(last_idx - coalesce(last_present, 0) AS INTEGER) AS streak_days FROM st
WHERE last_idx - coalesce(last_present, 0) >= 3
