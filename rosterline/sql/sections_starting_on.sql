SELECT DISTINCT c.id AS course_id, c.s.id AS section_id, c.s.start_at AS start_at, c.workflow_state
FROM (SELECT id, workflow_state, unnest(sections) AS s FROM lms_courses) c
WHERE coalesce(CASE WHEN regexp_full_match(c.s.start_at, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?') THEN TRY_CAST(substr(c.s.start_at, 1, 10) AS DATE) END = DATE '2026-07-07', false)
