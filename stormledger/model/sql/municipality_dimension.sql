SELECT
    trim(codigo_ibge, (SELECT characters FROM white_space)) AS municipality_code,
    municipio AS municipality_name,
    'PE' AS state
FROM municipalities
WHERE line_no IN (
    SELECT min(line_no)
    FROM (SELECT line_no, trim(codigo_ibge, (SELECT characters FROM white_space)) AS code
          FROM municipalities)
    WHERE code NOT IN ('', '0000000')
    GROUP BY code
)
UNION ALL
SELECT '0000000', 'Não identificado', NULL
