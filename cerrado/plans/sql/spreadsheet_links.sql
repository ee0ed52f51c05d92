SELECT page_id, abs_url AS url,
  CASE WHEN regexp_matches(text, '20\d{2}') THEN CAST(regexp_extract(text, '(20\d{2})', 1) AS INTEGER)
       WHEN regexp_matches(href, '20\d{2}') THEN CAST(regexp_extract(href, '(20\d{2})', 1) AS INTEGER) END AS ano,
  CASE WHEN regexp_matches(lower(text), '[12]\s*[ºo]\s*semestre')
         THEN CAST(regexp_extract(lower(text), '([12])\s*[ºo]\s*semestre', 1) AS INTEGER)
       WHEN regexp_matches(lower(text), 'semestre\s*[12]')
         THEN CAST(regexp_extract(lower(text), 'semestre\s*([12])', 1) AS INTEGER) END AS semestre
FROM {{portal_anchors}}
WHERE regexp_matches(lower(href), '\.(xls|xlsx|csv)$')
  AND (regexp_matches(lower(href), 'violencia|violência|domestica|doméstica')
       OR regexp_matches(lower(text), 'violencia|violência|domestica|doméstica'))
