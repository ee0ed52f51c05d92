WITH r AS (SELECT * FROM {{extract_bulletins}})
SELECT DISTINCT 'municipio' AS campo, municipio AS valor FROM r WHERE municipio IS NOT NULL
UNION ALL
SELECT DISTINCT 'ano', CAST(ano AS VARCHAR) FROM r WHERE ano IS NOT NULL
UNION ALL
SELECT 'categoria', c FROM (VALUES ('roubo'), ('furto'), ('mortes_violentas'), ('homicidio'), ('violencia_domestica')) t(c)
UNION ALL
SELECT 'mes', CAST(m AS VARCHAR) FROM range(1, 13) t(m)
