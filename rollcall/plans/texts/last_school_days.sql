-- The latest five school days of the school whose calendar sets the grid.
SELECT dt FROM calendar WHERE sc = 16 AND ho = '' AND dt <= :run_date ORDER BY dt DESC LIMIT 5
