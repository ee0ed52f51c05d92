WITH first_insert AS (
  SELECT id_canal, effective_date AS fd, change_id AS fc, nome
  FROM (SELECT *, row_number() OVER (PARTITION BY id_canal ORDER BY effective_date, change_id) AS rn
        FROM channel_changes WHERE op = 'insert') WHERE rn = 1),
relevant AS (
  SELECT c.id_canal, c.regiao, c.effective_date, c.change_id FROM channel_changes c JOIN first_insert f USING (id_canal)
  WHERE (c.effective_date = f.fd AND c.change_id = f.fc)
     OR (c.op <> 'insert' AND (c.effective_date > f.fd OR (c.effective_date = f.fd AND c.change_id > f.fc)))),
lagged AS (
  SELECT *, lag(regiao) OVER w AS prev, row_number() OVER w AS pos,
         row_number() OVER (PARTITION BY id_canal ORDER BY effective_date DESC, change_id DESC) AS back
  FROM relevant WINDOW w AS (PARTITION BY id_canal ORDER BY effective_date, change_id)),
last_change AS (
  SELECT id_canal, prev AS regiao_anterior FROM (
    SELECT *, row_number() OVER (PARTITION BY id_canal ORDER BY effective_date DESC, change_id DESC) AS k
    FROM lagged WHERE prev IS NOT NULL AND regiao IS DISTINCT FROM prev) WHERE k = 1)
SELECT row_number() OVER (ORDER BY f.fd, f.fc) AS sk_canal, f.id_canal, f.nome, l.regiao, c.regiao_anterior
FROM first_insert f JOIN lagged l ON l.id_canal = f.id_canal AND l.back = 1
LEFT JOIN last_change c ON c.id_canal = f.id_canal
