WITH r AS (SELECT * FROM {{extract_bulletins}})
SELECT 'municipio' AS dimensao, municipio AS valor, count(*) AS linhas, CAST(sum(quantidade) AS BIGINT) AS total
FROM r GROUP BY municipio
UNION ALL
SELECT 'categoria', categoria, count(*), CAST(sum(quantidade) AS BIGINT) FROM r GROUP BY categoria
UNION ALL
SELECT 'fonte', fonte, count(*), CAST(sum(quantidade) AS BIGINT) FROM r GROUP BY fonte
