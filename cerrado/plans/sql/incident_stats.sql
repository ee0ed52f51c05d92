WITH r AS (SELECT * FROM {{extract_bulletins}}),
m AS (SELECT municipio, sum(quantidade) AS t FROM r WHERE municipio IS NOT NULL GROUP BY municipio)
SELECT (SELECT CAST(coalesce(sum(quantidade), 0) AS BIGINT) FROM r) AS total_ocorrencias,
       (SELECT count(*) FROM r) AS total_registros,
       (SELECT count(*) FROM m) AS municipios,
       coalesce((SELECT CAST(sign(sum(t)) * ((2 * abs(CAST(sum(t) AS HUGEINT)) * 100 + count(*))
                                        // (2 * count(*))) AS DOUBLE) / 100 FROM m), 0.0) AS media_por_municipio
