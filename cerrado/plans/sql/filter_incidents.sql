SELECT doc_id, page_no, line_no, categoria, ano, mes, municipio, quantidade FROM {{extract_bulletins}}
WHERE categoria = 'roubo' AND ano = 2023
