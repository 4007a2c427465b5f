SELECT s.term_code, s.crn, s.subj_code, s.crse_numb,
       EXISTS (SELECT 1 FROM course_catalog c WHERE c.subj_code = s.subj_code AND c.crse_numb = s.crse_numb
               AND c.eff_term > s.term_code) AS future_version
FROM sections s
WHERE s.ssts_code = 'A'
  AND NOT EXISTS (SELECT 1 FROM course_catalog c WHERE c.subj_code = s.subj_code AND c.crse_numb = s.crse_numb
                  AND c.eff_term <= s.term_code)
