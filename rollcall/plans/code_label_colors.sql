WITH att AS (
  SELECT sc, sn, dy, dt, rtrim(al) AS al, rtrim(a0) AS a0, rtrim(a1) AS a1, rtrim(a2) AS a2,
         rtrim(a3) AS a3, rtrim(a4) AS a4, rtrim(a5) AS a5, rtrim(a6) AS a6, del, dts
  FROM attendance),
cmap AS (SELECT rtrim(cd) AS cd, rtrim(ti) AS ti, ad, ty FROM code_map),
cmap1 AS (
  SELECT cd, ti, ad, ty FROM (
    SELECT *, row_number() OVER (PARTITION BY cd ORDER BY ti, ad, ty) AS rn FROM cmap) WHERE rn = 1)
, codes AS (
  SELECT DISTINCT code FROM (
    SELECT al AS code FROM att UNION ALL SELECT a0 FROM att UNION ALL SELECT a1 FROM att
    UNION ALL SELECT a2 FROM att UNION ALL SELECT a3 FROM att UNION ALL SELECT a4 FROM att
    UNION ALL SELECT a5 FROM att UNION ALL SELECT a6 FROM att)
  WHERE code IS NOT NULL AND code <> '')
SELECT c.code, CASE WHEN m.ti IS NULL THEN c.code ELSE c.code || ' - ' || m.ti END AS label,
  CASE WHEN c.code = 'T' THEN 'yellowbg' WHEN m.ty = 2 THEN 'greenbg' WHEN m.ad = 0 THEN 'redbg'
       WHEN m.ty IN (4, 5) THEN 'greenbg' ELSE '' END AS color
FROM codes c LEFT JOIN cmap1 m ON m.cd = c.code
