SELECT 'contacts' AS source, pid AS id, sq, em AS address FROM contacts WHERE del = 0 AND (length(regexp_replace(em, '^\s+|\s+$', '', 'g')) > 0 AND NOT regexp_full_match(regexp_replace(em, '^\s+|\s+$', '', 'g'), '^[^@\s]+@[^@\s]+\.[^@\s]+$'))
UNION ALL
SELECT 'students', id, CAST(NULL AS INTEGER), pem FROM students WHERE del = 0 AND (length(regexp_replace(pem, '^\s+|\s+$', '', 'g')) > 0 AND NOT regexp_full_match(regexp_replace(pem, '^\s+|\s+$', '', 'g'), '^[^@\s]+@[^@\s]+\.[^@\s]+$'))
