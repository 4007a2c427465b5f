SELECT r.pidm, r.term_code, r.crn, r.rsts_code, r.credit_hr, i.id, i.first_name, i.mi, i.last_name
FROM registrations r
JOIN registration_statuses s ON s.code = r.rsts_code AND s.incl_sect_enrl = 'Y'
JOIN identities i ON i.pidm = r.pidm AND i.change_ind IS NULL
WHERE r.rsts_code IS NOT NULL
