SELECT c.id, c.enrollment_term_id, t.sis_term_id, c.name, c.course_code, c.sis_course_id, c.workflow_state,
       CAST(coalesce(len(c.sections), 0) AS BIGINT) AS section_count
FROM (SELECT DISTINCT * FROM lms_courses) c
LEFT JOIN lms_terms t ON t.id = c.enrollment_term_id
