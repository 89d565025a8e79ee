WITH con AS (
  SELECT pid, sq, rtrim(nm) AS nm, rtrim(rl) AS rl, rtrim(em) AS em, rtrim(an) AS an,
         rtrim(pc) AS pc, rtrim(lw) AS lw, np, del, dts
  FROM contacts)
SELECT pid, sq, nm, rl, em, an, pc, lw, np, dts FROM (
  SELECT *, row_number() OVER (PARTITION BY pid, sq ORDER BY dts DESC, del ASC, em ASC NULLS LAST,
    nm ASC NULLS LAST, rl ASC NULLS LAST, an ASC NULLS LAST, pc ASC NULLS LAST, lw ASC NULLS LAST,
    np ASC NULLS LAST) AS rn FROM con) WHERE rn = 1 AND del = 0
