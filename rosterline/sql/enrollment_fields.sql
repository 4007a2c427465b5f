SELECT DISTINCT id AS enrollment_id,
       CASE WHEN sis_user_id IS NOT NULL AND sis_user_id <> '' THEN sis_user_id ELSE "user".sis_user_id END AS campus_id,
       substr(coalesce(html_url, ''), 1, 128) AS url
FROM lms_enrollments
