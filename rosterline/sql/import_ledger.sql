SELECT term, run_id, enrollment_rows, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY term ORDER BY run_id DESC) AS rn
    FROM import_runs
    WHERE term IS NOT NULL
      AND workflow_state IN ('imported', 'imported_with_messages')
      AND enrollment_rows IS NOT NULL)
WHERE rn = 1
