WITH stu AS (
  SELECT id, sc, sn, rtrim(ln) AS ln, rtrim(fn) AS fn, bd, gr, rtrim(ad) AS ad, rtrim(cy) AS cy,
         rtrim(st) AS st, rtrim(zc) AS zc, rtrim(tl) AS tl, rtrim(cl) AS cl, rtrim(hl) AS hl,
         rtrim(lf) AS lf, rtrim(pg) AS pg, rtrim(pem) AS pem, rtrim(sem) AS sem, cu,
         rtrim(u11) AS u11, rtrim(tg) AS tg, rtrim(sp) AS sp, ed, ld, da, de, dp, del, dts
  FROM students),
act AS (
  SELECT * FROM stu
  WHERE del = 0 AND tg = '' AND gr NOT IN (-2, 14, 17, 18) AND sp NOT IN ('K', 'N')
    AND ed <= DATE '2024-02-20' AND sc IN (2, 3, 4, 5, 6, 7, 8, 9, 11, 12, 15, 16, 50, 60, 61, 62))
SELECT id, sc, sn, ln, fn, bd, gr, ad, cy, st, zc, tl, cl, hl, lf, pg, pem, sem, cu, u11, tg, sp, ed, ld, da, de, dp, del, dts FROM act
