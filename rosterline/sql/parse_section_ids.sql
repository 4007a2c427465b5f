WITH 
secs AS (
    SELECT DISTINCT c.id AS course_id, c.enrollment_term_id, c.sis_course_id, s.id AS section_id, s.sis_section_id
    FROM (SELECT id, enrollment_term_id, sis_course_id, unnest(sections) AS s FROM lms_courses) c(id, enrollment_term_id, sis_course_id, s)
    WHERE s IS NOT NULL
),
parsed AS (
    SELECT *,
        CASE
            WHEN sis_section_id IS NULL OR sis_section_id = '' THEN NULL
            WHEN contains(sis_section_id, ':') THEN
                CASE WHEN len(string_split(sis_section_id, ':')) IN (2, 3) THEN string_split(sis_section_id, ':')[1] END
            WHEN regexp_full_match(sis_section_id, '(\p{Nd}{6})([\pL\pM\p{Nd}\p{Pc}]+)') THEN substr(sis_section_id, 1, 6)
        END AS term,
        CASE
            WHEN sis_section_id IS NULL OR sis_section_id = '' THEN NULL
            WHEN contains(sis_section_id, ':') THEN
                CASE WHEN len(string_split(sis_section_id, ':')) IN (2, 3) THEN string_split(sis_section_id, ':')[2] END
            WHEN regexp_full_match(sis_section_id, '(\p{Nd}{6})([\pL\pM\p{Nd}\p{Pc}]+)') THEN substr(sis_section_id, 7)
        END AS crn
    FROM secs
)
SELECT DISTINCT course_id, section_id, sis_section_id, term, crn FROM parsed
