-- Every eligible contact e-mail and the parent e-mail on file of each reportable student.
SELECT id, coalesce(em, '') AS em, coalesce(pem, '') AS pem
FROM (
  SELECT DISTINCT s.id, c.em, s.pem
  FROM students s
  LEFT JOIN (
    SELECT pid, em FROM contacts
    WHERE em <> '' AND an IN ('', 'Y') AND (pc = 'Y' OR lw = 'Y') AND del = 0
      AND rl NOT IN ('23', '99') AND np <> 0) c
    ON c.pid = s.id
  WHERE s.del = 0 AND s.tg = '' AND s.gr NOT IN (-2, 14, 17, 18) AND s.sp NOT IN ('K', 'N')
    AND s.ed <= :run_date AND s.sc IN (2, 3, 4, 5, 6, 7, 8, 9, 11, 12, 15, 16, 50, 60, 61, 62)
    AND array_contains(cast(:schools AS array<int>), s.sc))
