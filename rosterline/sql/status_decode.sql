SELECT 'registration' AS kind, code, CASE WHEN code IN ('RE', 'RW') THEN 'active' ELSE 'deleted' END AS status
FROM (SELECT DISTINCT rsts_code AS code FROM registrations)
UNION ALL
SELECT 'section', code, CASE WHEN code = 'A' THEN 'active' ELSE 'deleted' END
FROM (SELECT DISTINCT ssts_code AS code FROM sections)
