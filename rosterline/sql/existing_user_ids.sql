SELECT DISTINCT sis_user_id FROM lms_users WHERE sis_user_id IS NOT NULL AND sis_user_id <> ''
