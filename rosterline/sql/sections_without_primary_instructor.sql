SELECT s.term_code, s.crn,
       (SELECT count(*) FROM instructor_assignments a WHERE a.term_code = s.term_code AND a.crn = s.crn) AS assignments
FROM sections s
WHERE s.ssts_code = 'A'
  AND NOT EXISTS (
      SELECT 1 FROM instructor_assignments a JOIN identities i ON i.pidm = a.pidm AND i.change_ind IS NULL
      WHERE a.term_code = s.term_code AND a.crn = s.crn AND (a.primary_ind = 'Y' OR a.primary_ind IS NULL))
