SELECT pidm, id, first_name, last_name,
       concat(lower(substr(first_name, 1, 1)), lower(replace(last_name, '-', '')), '1@students.example.edu') AS email
FROM identities WHERE change_ind IS NULL
