SELECT term_code, rsts_code, count(*) AS rows, count(DISTINCT pidm) AS students,
       coalesce(rsts_code IN (SELECT code FROM registration_statuses WHERE incl_sect_enrl = 'Y'), false) AS counted
FROM registrations GROUP BY term_code, rsts_code
