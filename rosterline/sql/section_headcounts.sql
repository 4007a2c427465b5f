SELECT s.term_code, s.crn, s.ssts_code,
       (SELECT count(DISTINCT r.pidm) FROM registrations r
         WHERE r.term_code = s.term_code AND r.crn = s.crn AND r.rsts_code IN ('RE', 'RW')) AS active_students,
       (SELECT count(*) FROM registrations r WHERE r.term_code = s.term_code AND r.crn = s.crn) AS registrations,
       (SELECT count(DISTINCT a.pidm) FROM instructor_assignments a
         WHERE a.term_code = s.term_code AND a.crn = s.crn AND (a.primary_ind = 'Y' OR a.primary_ind IS NULL)) AS instructors
FROM sections s
