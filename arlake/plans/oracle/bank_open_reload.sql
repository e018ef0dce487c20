-- Open bank lines: never-clearing accounts whole, open-item accounts only while open.
SELECT * FROM bank_lines
WHERE TRIM(MANDT) = '310'
QUALIFY ROW_NUMBER() OVER (PARTITION BY MANDT, BUKRS, HKONT, GJAHR, BELNR, BUZEI
                           ORDER BY EXTRACTED_AT DESC) = 1
    AND (NOT COALESCE(TRIM(XOPVW) = 'X', FALSE) OR COALESCE(TRIM(AUGBL), '') = '')
