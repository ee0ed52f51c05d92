SELECT categoria, CAST(sum(quantidade) AS BIGINT) AS total FROM {{extract_bulletins}} GROUP BY categoria
