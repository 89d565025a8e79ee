WITH cal AS (SELECT sc, dy, dt, rtrim(ho) AS ho, rtrim(bl) AS bl FROM calendar)
SELECT sc, dy, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT dt) AS BIGINT) AS dates
FROM cal GROUP BY sc, dy HAVING count(*) >= 2
