SELECT t.term, concat('no active platform term for SIS term ', t.term) AS error
FROM (SELECT DISTINCT term_code AS term FROM registrations WHERE term_code IS NOT NULL) t
WHERE NOT EXISTS (SELECT 1 FROM lms_terms l WHERE l.workflow_state = 'active' AND l.sis_term_id = t.term)
