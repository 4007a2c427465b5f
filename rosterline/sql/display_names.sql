WITH n AS (
    SELECT pidm, id, coalesce(regexp_replace(first_name, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g'), '') AS first, coalesce(regexp_replace(last_name, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g'), '') AS last
    FROM identities WHERE change_ind IS NULL
)
SELECT pidm, id, first, last,
       regexp_replace(concat(first, ' ', last), '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') AS full_name,
       regexp_replace(concat(last, ', ', first), '^[, ]+|[, ]+$', '', 'g') AS sortable_name
FROM n
