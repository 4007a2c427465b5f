SELECT pidm, count(*) FILTER (WHERE change_ind IS NULL) AS current_rows, count(*) AS total_rows,
       CASE WHEN count(*) FILTER (WHERE change_ind IS NULL) = 0 THEN 'no_current' ELSE 'several_current' END AS problem
FROM identities GROUP BY pidm HAVING count(*) FILTER (WHERE change_ind IS NULL) <> 1
