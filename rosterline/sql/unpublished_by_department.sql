SELECT enrollment_term_id, coalesce(CAST(account_id AS VARCHAR), 'Unknown') AS account,
       list_sort(list(DISTINCT {'id': id, 'name': name, 'course_code': coalesce(course_code, 'N/A'), 'workflow_state': workflow_state})) AS courses
FROM (SELECT DISTINCT * FROM lms_courses WHERE workflow_state = 'unpublished')
GROUP BY enrollment_term_id, coalesce(CAST(account_id AS VARCHAR), 'Unknown')
