WITH abs AS (SELECT sc, rtrim(cd) AS cd, rtrim(ti) AS ti, ad, del FROM absence_codes)
, cm AS (SELECT rtrim(cd) AS cd, ad FROM code_map)
SELECT DISTINCT a.sc, a.cd, a.ad AS school_ad, m.ad AS map_ad
FROM abs a JOIN cm m ON m.cd = a.cd
WHERE a.del = 0 AND (a.ad IS NULL OR m.ad IS NULL OR a.ad <> m.ad)
