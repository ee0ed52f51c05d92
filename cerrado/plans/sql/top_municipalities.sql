SELECT municipio, CAST(sum(quantidade) AS BIGINT) AS total FROM {{extract_bulletins}}
WHERE municipio IS NOT NULL GROUP BY municipio ORDER BY total DESC, municipio LIMIT 15
