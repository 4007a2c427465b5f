SELECT id, sis_term_id, name, start_at, end_at FROM lms_terms WHERE workflow_state = 'active'
