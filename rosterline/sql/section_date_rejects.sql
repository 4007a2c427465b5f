WITH 
t AS (
    SELECT *, coalesce(regexp_replace(lms_section_id, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g'), '') AS tid,
              coalesce(regexp_replace(sectionStartDate, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g'), '') AS tstart,
              coalesce(regexp_replace(sectionEndDate, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g'), '') AS tend
    FROM section_date_requests
)
SELECT lms_section_id, sectionStartDate, sectionEndDate,
       CASE WHEN tid = '' THEN 'blank_id' ELSE 'blank_dates' END AS reason
FROM t WHERE tid = '' OR (tstart = '' AND tend = '')
