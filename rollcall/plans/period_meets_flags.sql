WITH cal AS (SELECT sc, dy, dt, rtrim(ho) AS ho, rtrim(bl) AS bl FROM calendar)
SELECT sc, dy, dt, CASE WHEN bl = '' OR contains(bl, '0') THEN 'X' ELSE '' END AS d0, CASE WHEN bl = '' OR contains(bl, '1') THEN 'X' ELSE '' END AS d1, CASE WHEN bl = '' OR contains(bl, '2') THEN 'X' ELSE '' END AS d2, CASE WHEN bl = '' OR contains(bl, '3') THEN 'X' ELSE '' END AS d3, CASE WHEN bl = '' OR contains(bl, '4') THEN 'X' ELSE '' END AS d4, CASE WHEN bl = '' OR contains(bl, '5') THEN 'X' ELSE '' END AS d5, CASE WHEN bl = '' OR contains(bl, '6') THEN 'X' ELSE '' END AS d6 FROM cal
