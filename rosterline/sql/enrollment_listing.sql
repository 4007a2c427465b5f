SELECT course_id, id AS enrollment_id, user_id, course_section_id, type, enrollment_state, invitation_accepted,
       "user".name AS user_name, sis_user_id, html_url, "user".sis_user_id AS user_sis_user_id
FROM lms_enrollments
