WITH recs AS (
  SELECT doc_id, page_no, line_no, categoria, municipio, CAST(NULL AS VARCHAR) AS tipo, quantidade FROM {{section_lines}}
  UNION ALL
  SELECT doc_id, page_no, line_no, 'mortes_violentas', municipio, tipo, quantidade FROM {{death_lines}}),
per AS (SELECT * FROM {{bulletin_periods}}),
yielding AS (SELECT DISTINCT r.doc_id, p.ano, p.mes FROM recs r JOIN per p USING (doc_id)),
kept AS (
  SELECT min(doc_id) AS doc_id FROM yielding
  GROUP BY ano, mes, CASE WHEN ano IS NULL THEN doc_id END)
SELECT r.doc_id, r.page_no, r.line_no, r.categoria, p.ano, p.mes, r.municipio, r.tipo, r.quantidade, p.url AS fonte
FROM recs r JOIN per p USING (doc_id)
WHERE r.doc_id IN (SELECT doc_id FROM kept)
