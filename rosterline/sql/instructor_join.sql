SELECT a.term_code, a.crn, a.pidm, i.id, s.ssts_code
FROM instructor_assignments a
JOIN sections s ON s.term_code = a.term_code AND s.crn = a.crn
JOIN identities i ON i.pidm = a.pidm AND i.change_ind IS NULL
WHERE a.primary_ind = 'Y' OR a.primary_ind IS NULL
