WITH abs AS (SELECT sc, rtrim(cd) AS cd, rtrim(ti) AS ti, ad, del FROM absence_codes)
SELECT DISTINCT cd, ti FROM abs WHERE sc IN (16) AND del = 0
