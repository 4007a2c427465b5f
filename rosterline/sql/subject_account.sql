SELECT subj_code,
    CASE
        WHEN subj_code IN ('FY', 'SK') THEN 'UC'
        WHEN subj_code IN ('ED', 'SE', 'RD', 'EC') THEN 'ED'
        WHEN subj_code IN ('MJ', 'SP', 'MC') THEN 'MC'
        WHEN subj_code IN ('HI', 'SO', 'SS', 'PS', 'PA', 'RP', 'PL') THEN 'SS'
        WHEN subj_code IN ('CJ') THEN 'CJ'
        WHEN subj_code IN ('RU', 'AB', 'HD', 'SA', 'FR', 'EN') THEN 'EN'
        WHEN subj_code IN ('EH', 'BF', 'BI', 'PH', 'CH', 'SC') THEN 'NSEH'
        WHEN subj_code IN ('MA', 'CS') THEN 'MCIS'
        WHEN subj_code IN ('RE', 'PE', 'HL', 'PED') THEN 'HPER'
        WHEN subj_code IN ('OMP', 'AC', 'BA') THEN 'BA'
        WHEN subj_code IN ('AR', 'TH', 'MU') THEN 'FA'
        WHEN subj_code IN ('MS') THEN 'ROTC'
        WHEN subj_code IN ('ET') THEN 'ET'
        WHEN subj_code IN ('SW') THEN 'SW'
        ELSE 'ROOT'
    END AS account_id
FROM (SELECT DISTINCT subj_code FROM sections)
