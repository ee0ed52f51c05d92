WITH pages AS (
  SELECT page_id, body FROM portal_pages
  WHERE status_code = 200 AND starts_with(content_type, 'application/json') AND coalesce(json_valid(body), false)),
lists AS (
  SELECT page_id, CASE
    WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
    WHEN json_type(body) = 'OBJECT' THEN coalesce(
      CASE WHEN json_type(body, '$.data') = 'ARRAY' AND json_array_length(body, '$.data') > 0 THEN json_extract(body, '$.data[*]') END,
      CASE WHEN json_type(body, '$.dados') = 'ARRAY' AND json_array_length(body, '$.dados') > 0 THEN json_extract(body, '$.dados[*]') END,
      CASE WHEN json_type(body, '$.results') = 'ARRAY' AND json_array_length(body, '$.results') > 0 THEN json_extract(body, '$.results[*]') END,
      CASE WHEN json_type(body, '$.records') = 'ARRAY' AND json_array_length(body, '$.records') > 0 THEN json_extract(body, '$.records[*]') END,
      CASE WHEN json_type(body, '$.items') = 'ARRAY' AND json_array_length(body, '$.items') > 0 THEN json_extract(body, '$.items[*]') END,
      [CAST(body AS JSON)]) END AS recs
  FROM pages),
records AS (SELECT page_id, unnest(recs) AS rec, unnest(range(1, len(recs) + 1)) AS record_no FROM lists),
objects AS (SELECT page_id, record_no, rec, json_keys(rec) AS ks FROM records WHERE json_type(rec) = 'OBJECT'),
json_fields AS (
  SELECT page_id, CAST(record_no AS INTEGER) AS record_no, ks[i] AS campo, rec ->> ks[i] AS valor, i AS pos
  FROM (SELECT *, unnest(range(1, len(ks) + 1)) AS i FROM objects)),
html_fields AS (
  SELECT page_id, table_no * 10000 + row_no AS record_no, campo, valor, 0 AS pos FROM {{html_table_records}}),
fields AS (
  SELECT * FROM json_fields
  UNION ALL
  SELECT h.page_id, h.record_no, h.campo, h.valor, h.pos FROM html_fields h WHERE NOT EXISTS (SELECT 1 FROM json_fields)),
mapped AS (
  SELECT page_id, record_no, pos, valor, CASE lower(trim(campo))
    WHEN 'tipo' THEN 'tipo_ocorrencia' WHEN 'tipo de ocorrência' THEN 'tipo_ocorrencia' WHEN 'tipo de crime' THEN 'tipo_ocorrencia'
    WHEN 'ocorrência' THEN 'tipo_ocorrencia' WHEN 'crime' THEN 'tipo_ocorrencia'
    WHEN 'município' THEN 'municipio' WHEN 'cidade' THEN 'municipio' WHEN 'local' THEN 'municipio'
    WHEN 'região' THEN 'regiao' WHEN 'area' THEN 'regiao'
    WHEN 'qtd' THEN 'quantidade' WHEN 'total' THEN 'quantidade' WHEN 'valor' THEN 'quantidade' WHEN 'numero' THEN 'quantidade'
    WHEN 'year' THEN 'ano' WHEN 'mês' THEN 'mes' WHEN 'month' THEN 'mes' WHEN 'período' THEN 'periodo' WHEN 'date' THEN 'periodo'
    ELSE lower(trim(campo)) END AS field,
    regexp_matches(trim(valor), '^[+-]?[0-9]+$') AND TRY_CAST(trim(valor) AS INTEGER) IS NOT NULL AS is_int
  FROM fields),
agg AS (
  SELECT page_id, record_no,
    arg_max(valor, pos) FILTER (WHERE field = 'tipo_ocorrencia') AS tipo_ocorrencia,
    arg_max(valor, pos) FILTER (WHERE field = 'municipio') AS municipio,
    arg_max(valor, pos) FILTER (WHERE field = 'regiao') AS regiao,
    arg_max(valor, pos) FILTER (WHERE field = 'periodo') AS periodo,
    arg_max(valor, pos) FILTER (WHERE field = 'quantidade') AS q,
    arg_max(valor, pos) FILTER (WHERE field = 'ano') AS a,
    arg_max(valor, pos) FILTER (WHERE field = 'mes') AS m,
    count(*) FILTER (WHERE field = 'quantidade') AS has_q, count(*) FILTER (WHERE field = 'ano') AS has_a,
    count(*) FILTER (WHERE field = 'mes') AS has_m,
    arg_min(valor, pos) FILTER (WHERE is_int) AS first_int
  FROM mapped GROUP BY page_id, record_no),
texts AS (
  SELECT page_id, record_no, tipo_ocorrencia, municipio, regiao, periodo,
    CASE WHEN has_q > 0 THEN q ELSE coalesce(first_int, '1') END AS qtd_text,
    CASE WHEN has_a > 0 THEN a ELSE '2025' END AS ano_text,
    CASE WHEN has_m > 0 AND trim(m) <> '' THEN m END AS mes_text
  FROM agg)
SELECT page_id, record_no, coalesce(tipo_ocorrencia, 'Não especificado') AS tipo_ocorrencia,
  coalesce(municipio, 'Não especificado') AS municipio, coalesce(regiao, 'Não especificado') AS regiao,
  coalesce(periodo, 'Não especificado') AS periodo,
  TRY_CAST(trim(qtd_text) AS INTEGER) AS quantidade, TRY_CAST(trim(ano_text) AS INTEGER) AS ano, TRY_CAST(trim(mes_text) AS INTEGER) AS mes
FROM texts
WHERE regexp_matches(trim(qtd_text), '^[+-]?[0-9]+$') AND TRY_CAST(trim(qtd_text) AS INTEGER) IS NOT NULL
  AND regexp_matches(trim(ano_text), '^[+-]?[0-9]+$') AND TRY_CAST(trim(ano_text) AS INTEGER) IS NOT NULL
  AND (mes_text IS NULL OR (regexp_matches(trim(mes_text), '^[+-]?[0-9]+$') AND TRY_CAST(trim(mes_text) AS INTEGER) IS NOT NULL))
