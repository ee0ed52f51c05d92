SELECT id_produto, nome, categoria, data_inicio, data_fim, ativo,
  row_number() OVER (PARTITION BY id_produto ORDER BY data_inicio, sk_produto) AS versao
FROM {{product_scd2}}
