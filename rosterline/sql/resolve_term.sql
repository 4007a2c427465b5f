WITH 
resolution AS (
    SELECT t.term, (SELECT min(id) FROM lms_terms l WHERE l.workflow_state = 'active' AND l.sis_term_id = t.term) AS lms_term_id
    FROM (SELECT DISTINCT term_code AS term FROM registrations WHERE term_code IS NOT NULL) t
)
SELECT term, lms_term_id, lms_term_id IS NOT NULL AS resolved FROM resolution
