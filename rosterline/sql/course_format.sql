SELECT seq_numb,
    CASE
        WHEN seq_numb IN ('E01', 'E02', 'E03', 'E04') THEN 'online'
        WHEN seq_numb IN ('HE1', 'HE2', 'HE3', 'DE1', 'DE2', 'DE3', 'DE4', 'DE5', 'DE6', 'DE7', 'DE8', 'DE9', 'DE10') THEN 'blended'
        ELSE 'on_campus'
    END AS format
FROM (SELECT DISTINCT seq_numb FROM sections)
