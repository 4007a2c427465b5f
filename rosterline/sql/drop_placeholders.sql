SELECT * FROM identities
WHERE change_ind IS NULL
  AND first_name IS NOT NULL AND first_name <> ''
  AND last_name IS NOT NULL AND last_name <> ''
  AND lower(first_name) NOT LIKE '%do%not%use%'
  AND lower(last_name) NOT LIKE '%do%not%use%'
