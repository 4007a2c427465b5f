SELECT id, coalesce(CAST(account_id AS VARCHAR), 'Unknown') AS account,
       coalesce(course_code, 'N/A') AS course_code,
       coalesce(workflow_state, 'unknown') AS workflow_state,
       list_transform(list_sort(list_transform(coalesce(sections, []), lambda s: {'id': s.id, 'name': s.name})),
                      lambda s: coalesce(s.name, 'Unnamed')) AS section_names
FROM (SELECT DISTINCT * FROM lms_courses)
