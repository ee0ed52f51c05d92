WITH inserted AS (SELECT doc_id, count(*) AS ins FROM {{extract_bulletins}} GROUP BY doc_id),
found AS (
  SELECT doc_id, count(*) AS n FROM (SELECT doc_id FROM {{section_lines}} UNION ALL SELECT doc_id FROM {{death_lines}})
  GROUP BY doc_id),
blank AS (SELECT doc_id, bool_and(regexp_matches(text, '^\s*$')) AS all_blank FROM bulletin_pages GROUP BY doc_id),
status AS (
  SELECT b.doc_id, CASE WHEN b.all_blank THEN 'erro'
                        WHEN coalesce(i.ins, 0) = 0 AND coalesce(f.n, 0) - coalesce(i.ins, 0) > 0 THEN 'ignorado'
                        ELSE 'sucesso' END AS status
  FROM blank b LEFT JOIN inserted i USING (doc_id) LEFT JOIN found f USING (doc_id))
SELECT count(*) AS total_execucoes, count(*) FILTER (WHERE status = 'sucesso') AS sucesso,
  count(*) FILTER (WHERE status = 'erro') AS erro
FROM status
