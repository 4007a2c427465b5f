SELECT u.sis_user_id,
       (SELECT max(i.pidm) FROM identities i WHERE i.change_ind IS NULL AND i.id = u.sis_user_id) AS pidm,
       (SELECT max(i.pidm) FROM identities i WHERE i.change_ind IS NULL AND i.id = u.sis_user_id) IS NOT NULL AS resolved
FROM (SELECT DISTINCT sis_user_id FROM lms_users WHERE sis_user_id IS NOT NULL AND sis_user_id <> '') u
