WITH con AS (
  SELECT pid, sq, rtrim(nm) AS nm, rtrim(rl) AS rl, rtrim(em) AS em, rtrim(an) AS an,
         rtrim(pc) AS pc, rtrim(lw) AS lw, np, del, dts
  FROM contacts),
elig AS (
  SELECT * FROM con
  WHERE em <> '' AND an IN ('', 'Y') AND (pc = 'Y' OR lw = 'Y') AND del = 0
    AND rl NOT IN ('23', '99') AND np <> 0)
SELECT pid, sq, nm, rl, em, an, pc, lw, np, del, dts FROM elig
