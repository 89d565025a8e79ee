WITH att AS (
  SELECT sc, sn, dy, dt, rtrim(al) AS al, rtrim(a0) AS a0, rtrim(a1) AS a1, rtrim(a2) AS a2,
         rtrim(a3) AS a3, rtrim(a4) AS a4, rtrim(a5) AS a5, rtrim(a6) AS a6, del, dts
  FROM attendance),
abs AS (SELECT sc, rtrim(cd) AS cd, rtrim(ti) AS ti, ad, del FROM absence_codes),
mk AS (
  SELECT sc, sn, al AS code FROM att WHERE del = 0 UNION ALL SELECT sc, sn, a0 FROM att WHERE del = 0
  UNION ALL SELECT sc, sn, a1 FROM att WHERE del = 0 UNION ALL SELECT sc, sn, a2 FROM att WHERE del = 0
  UNION ALL SELECT sc, sn, a3 FROM att WHERE del = 0 UNION ALL SELECT sc, sn, a4 FROM att WHERE del = 0
  UNION ALL SELECT sc, sn, a5 FROM att WHERE del = 0 UNION ALL SELECT sc, sn, a6 FROM att WHERE del = 0)
, cm AS (SELECT rtrim(cd) AS cd FROM code_map),
g AS (SELECT sc, code, CAST(count(*) AS BIGINT) AS marks FROM mk WHERE code IS NOT NULL AND code <> '' GROUP BY sc, code),
f AS (SELECT g.*, EXISTS (SELECT 1 FROM abs a WHERE a.sc = g.sc AND a.cd = g.code AND a.del = 0) AS in_school_codes,
  EXISTS (SELECT 1 FROM cm WHERE cm.cd = g.code) AS in_code_map FROM g)
SELECT * FROM f WHERE NOT in_school_codes OR NOT in_code_map
