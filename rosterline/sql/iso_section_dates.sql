SELECT term_code, crn,
       concat(strftime(ptrm_start_date, '%Y-%m-%d'), 'T08:00:00Z') AS start_date,
       concat(strftime(ptrm_end_date, '%Y-%m-%d'), 'T23:59:00Z') AS end_date
FROM sections
