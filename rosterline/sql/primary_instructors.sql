SELECT * FROM instructor_assignments WHERE primary_ind = 'Y' OR primary_ind IS NULL
