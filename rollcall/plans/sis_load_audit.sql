SELECT 'students' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT coalesce(id IS NULL OR sc IS NULL OR sn IS NULL, false)) AS BIGINT) AS rows_loaded, CAST(count(*) FILTER (WHERE coalesce(id IS NULL OR sc IS NULL OR sn IS NULL, false)) AS BIGINT) AS rows_quarantined FROM students
UNION ALL
SELECT 'enrollments' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT coalesce(sc IS NULL OR sn IS NULL OR yr IS NULL OR ld < ed, false)) AS BIGINT) AS rows_loaded, CAST(count(*) FILTER (WHERE coalesce(sc IS NULL OR sn IS NULL OR yr IS NULL OR ld < ed, false)) AS BIGINT) AS rows_quarantined FROM enrollments
UNION ALL
SELECT 'attendance' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT coalesce(sc IS NULL OR sn IS NULL OR dy IS NULL OR dt IS NULL, false)) AS BIGINT) AS rows_loaded, CAST(count(*) FILTER (WHERE coalesce(sc IS NULL OR sn IS NULL OR dy IS NULL OR dt IS NULL, false)) AS BIGINT) AS rows_quarantined FROM attendance
UNION ALL
SELECT 'contacts' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT coalesce(pid IS NULL OR sq IS NULL, false)) AS BIGINT) AS rows_loaded, CAST(count(*) FILTER (WHERE coalesce(pid IS NULL OR sq IS NULL, false)) AS BIGINT) AS rows_quarantined FROM contacts
UNION ALL
SELECT 'calendar' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT coalesce(sc IS NULL OR dy IS NULL OR dt IS NULL, false)) AS BIGINT) AS rows_loaded, CAST(count(*) FILTER (WHERE coalesce(sc IS NULL OR dy IS NULL OR dt IS NULL, false)) AS BIGINT) AS rows_quarantined FROM calendar
UNION ALL
SELECT 'absence_codes' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT coalesce(sc IS NULL OR cd IS NULL, false)) AS BIGINT) AS rows_loaded, CAST(count(*) FILTER (WHERE coalesce(sc IS NULL OR cd IS NULL, false)) AS BIGINT) AS rows_quarantined FROM absence_codes
UNION ALL
SELECT 'code_map' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT coalesce(cd IS NULL, false)) AS BIGINT) AS rows_loaded, CAST(count(*) FILTER (WHERE coalesce(cd IS NULL, false)) AS BIGINT) AS rows_quarantined FROM code_map
UNION ALL
SELECT 'code_values' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT coalesce(tc IS NULL OR fc IS NULL OR cd IS NULL, false)) AS BIGINT) AS rows_loaded, CAST(count(*) FILTER (WHERE coalesce(tc IS NULL OR fc IS NULL OR cd IS NULL, false)) AS BIGINT) AS rows_quarantined FROM code_values
UNION ALL
SELECT 'schools' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT coalesce(cd IS NULL, false)) AS BIGINT) AS rows_loaded, CAST(count(*) FILTER (WHERE coalesce(cd IS NULL, false)) AS BIGINT) AS rows_quarantined FROM schools
UNION ALL
SELECT 'staff' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT coalesce(sc IS NULL OR tn IS NULL, false)) AS BIGINT) AS rows_loaded, CAST(count(*) FILTER (WHERE coalesce(sc IS NULL OR tn IS NULL, false)) AS BIGINT) AS rows_quarantined FROM staff
UNION ALL
SELECT 'mail_templates' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT coalesce(template_key IS NULL, false)) AS BIGINT) AS rows_loaded, CAST(count(*) FILTER (WHERE coalesce(template_key IS NULL, false)) AS BIGINT) AS rows_quarantined FROM mail_templates
