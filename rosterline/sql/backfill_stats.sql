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
),
resolution AS (
    SELECT t.term, (SELECT min(id) FROM lms_terms l WHERE l.workflow_state = 'active' AND l.sis_term_id = t.term) AS lms_term_id
    FROM (SELECT DISTINCT term_code AS term FROM registrations WHERE term_code IS NOT NULL) t
),
scope AS (
    SELECT r.term AS T, p.* FROM resolution r JOIN parsed p ON p.enrollment_term_id = r.lms_term_id
    WHERE r.lms_term_id IS NOT NULL
),
tracked AS (
    SELECT DISTINCT T AS term, crn, course_id, section_id, sis_course_id, sis_section_id FROM scope WHERE term = T
),
skipped AS (
    SELECT DISTINCT T AS term, course_id, section_id, sis_section_id,
           CASE WHEN term IS NULL THEN 'unparsable' ELSE 'other_term' END AS reason
    FROM scope WHERE term IS NULL OR term <> T
),
keys AS (SELECT id AS campus_id, max(pidm) AS pidm FROM identities WHERE change_ind IS NULL GROUP BY id),
gathered AS (
    SELECT DISTINCT t.term, t.crn, e.type, e.user_id, e.id AS enrollment_id, e.course_id, e.course_section_id AS section_id,
           substr(coalesce(e.html_url, ''), 1, 128) AS url,
           CASE WHEN e.sis_user_id IS NOT NULL AND e.sis_user_id <> '' THEN e.sis_user_id ELSE e.user.sis_user_id END AS campus_id
    FROM lms_enrollments e
    JOIN (SELECT DISTINCT term, crn, section_id FROM tracked) t ON t.section_id = e.course_section_id
    WHERE e.type IN ('StudentEnrollment', 'TeacherEnrollment') AND e.enrollment_state = 'active'
),
resolved AS (SELECT g.*, k.pidm FROM gathered g LEFT JOIN keys k ON k.campus_id = g.campus_id)
SELECT r.term,
       (SELECT count(*) FROM tracked t WHERE t.term = r.term) AS sections,
       (SELECT count(*) FROM skipped s WHERE s.term = r.term) AS skipped_sections,
       (SELECT count(*) FROM resolved g WHERE g.term = r.term) AS enrollments,
       (SELECT count(*) FROM resolved g WHERE g.term = r.term AND g.pidm IS NULL) AS unresolved_users,
       (SELECT count(*) FROM resolved g WHERE g.term = r.term AND g.pidm IS NOT NULL) AS resolved_enrollments
FROM resolution r WHERE r.lms_term_id IS NOT NULL
