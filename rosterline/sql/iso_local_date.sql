SELECT start_at, CASE WHEN regexp_full_match(start_at, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?') THEN TRY_CAST(substr(start_at, 1, 10) AS DATE) END AS local_date
FROM (SELECT DISTINCT s.start_at AS start_at FROM (SELECT unnest(sections) AS s FROM lms_courses) WHERE s.start_at IS NOT NULL)
