SELECT DISTINCT substr(sis_course_id, 1, 6) AS term, id, name, course_code, sis_course_id, workflow_state
FROM lms_courses WHERE sis_course_id IS NOT NULL AND length(sis_course_id) >= 6
