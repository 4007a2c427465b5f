SELECT term_code, crn, CAST(ptrm_start_date AS DATE) AS start_date,
       concat(lpad(CAST(year(ptrm_start_date) AS VARCHAR), 4, '0'),
              CASE WHEN month(ptrm_start_date) >= 8 THEN '10' WHEN month(ptrm_start_date) >= 5 THEN '30' ELSE '20' END) AS computed_term
FROM sections WHERE ptrm_start_date IS NOT NULL
