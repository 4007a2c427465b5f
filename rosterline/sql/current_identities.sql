SELECT * FROM identities WHERE change_ind IS NULL
