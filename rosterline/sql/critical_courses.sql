WITH 
unpub AS (SELECT DISTINCT * FROM lms_courses WHERE workflow_state = 'unpublished'),
matched AS (
    SELECT u.*, list_filter(coalesce(u.sections, []), lambda s: coalesce(CASE WHEN regexp_full_match(s.start_at, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?') THEN TRY_CAST(substr(s.start_at, 1, 10) AS DATE) END = DATE '2026-07-07', false)) AS matching
    FROM unpub u
)
SELECT enrollment_term_id, id AS course_id, name AS course_name, CAST(len(matching) AS BIGINT) AS sections_starting,
       list_sort(list_transform(matching, lambda s: coalesce(s.name, 'Unnamed'))) AS section_names
FROM matched WHERE len(matching) > 0
