WITH cmap AS (SELECT rtrim(cd) AS cd, rtrim(ti) AS ti, ad, ty FROM code_map),
cmap1 AS (
  SELECT cd, ti, ad, ty FROM (
    SELECT *, row_number() OVER (PARTITION BY cd ORDER BY ti, ad, ty) AS rn FROM cmap) WHERE rn = 1)
SELECT cd, ti, ad, ty FROM cmap1
