WITH flat AS (
    SELECT course_id, id AS enrollment_id, user_id, course_section_id, type, enrollment_state, invitation_accepted,
           "user".name AS user_name, sis_user_id, html_url, "user".sis_user_id AS user_sis_user_id
    FROM lms_enrollments
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY course_id
        ORDER BY enrollment_id NULLS FIRST, user_id NULLS FIRST, course_section_id NULLS FIRST, type NULLS FIRST,
                 enrollment_state NULLS FIRST, invitation_accepted NULLS FIRST, user_name NULLS FIRST,
                 sis_user_id NULLS FIRST, html_url NULLS FIRST, user_sis_user_id NULLS FIRST) AS rank,
           count(*) OVER (PARTITION BY course_id) AS total
    FROM flat
)
SELECT course_id, CAST(rank AS INTEGER) AS rank, enrollment_id, user_id, course_section_id, type, enrollment_state,
       invitation_accepted, user_name, greatest(total - 10, 0) AS more
FROM ranked WHERE rank <= 10
