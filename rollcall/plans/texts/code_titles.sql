-- Absence codes and titles defined at the schools.
SELECT DISTINCT cd, ti FROM absence_codes WHERE del = 0 AND array_contains(cast(:schools AS array<int>), sc)
