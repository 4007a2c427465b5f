SELECT DISTINCT id, name, course_code, sis_course_id, workflow_state,
       '2026-08-07T17:00:00Z' AS end_at, true AS restrict_enrollments_to_course_dates
FROM lms_courses WHERE sis_course_id IS NOT NULL AND starts_with(sis_course_id, '202630')
