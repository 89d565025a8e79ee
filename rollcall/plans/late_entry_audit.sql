WITH r AS (SELECT sc, dt, date_diff('day', dt, CAST(dts AS DATE)) AS delay FROM attendance)
SELECT sc, CAST(date_trunc('week', dt) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE delay >= 2) AS BIGINT) AS late_rows, CAST(max(delay) AS INTEGER) AS max_delay
FROM r GROUP BY ALL
