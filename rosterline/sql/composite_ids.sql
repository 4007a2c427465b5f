SELECT term_code, crn,
       concat(term_code, subj_code, crse_numb, seq_numb, crn) AS course_id,
       concat(term_code, crn) AS section_id,
       concat(subj_code, ' ', crse_numb, ' ', seq_numb) AS short_name
FROM sections
