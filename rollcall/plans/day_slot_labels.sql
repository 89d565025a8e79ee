WITH cal AS (SELECT sc, dy, dt, rtrim(ho) AS ho, rtrim(bl) AS bl FROM calendar),
last5 AS (
  SELECT dt FROM cal WHERE sc = 16 AND dt <= DATE '2024-02-20' AND ho = '' ORDER BY dt DESC LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY dt) AS INTEGER) AS slot, dt, strftime(dt, '%A %-m/%-d') AS label FROM last5
