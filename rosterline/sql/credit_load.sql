SELECT r.pidm, r.term_code, SUM(r.credit_hr) AS total_hours,
       CASE WHEN SUM(r.credit_hr) >= 12 THEN 'F' ELSE 'P' END AS ft_pt_status
FROM registrations r
WHERE r.rsts_code IS NOT NULL
  AND r.rsts_code IN (SELECT code FROM registration_statuses WHERE incl_sect_enrl = 'Y')
GROUP BY r.pidm, r.term_code
