WITH 
t AS (
    SELECT *, coalesce(regexp_replace(lms_section_id, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g'), '') AS tid,
              coalesce(regexp_replace(sectionStartDate, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g'), '') AS tstart,
              coalesce(regexp_replace(sectionEndDate, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g'), '') AS tend
    FROM section_date_requests
)
SELECT tid AS section_id, tstart AS start_at, tend AS end_at FROM t WHERE tid <> '' AND (tstart <> '' OR tend <> '')
