SELECT DISTINCT sis_course_id FROM lms_courses WHERE sis_course_id IS NOT NULL AND sis_course_id <> ''
