-- Current name of each employee: the record that ends 99991231.
SELECT NULLIF(TRIM(PERNR), '') AS employee_id, NULLIF(TRIM(ENAME), '') AS name
FROM employees
WHERE TRIM(MANDT) = '310' AND TRIM(ENDDA) = '99991231' AND NULLIF(TRIM(PERNR), '') IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY NULLIF(TRIM(PERNR), '')
                           ORDER BY TRIM(BEGDA) DESC, TRIM(SUBTY)) = 1
