SELECT f.*, p.nome AS nome_produto, p.categoria, p.ativo, c.nome AS nome_cliente, c.cidade, c.estado,
  ch.nome AS nome_canal, year(DATE '2021-01-01' + (f.sk_data - 1)) AS ano, month(DATE '2021-01-01' + (f.sk_data - 1)) AS mes
FROM {{load_facts}} f JOIN {{product_scd2}} p USING (sk_produto) JOIN {{customer_dimension}} c USING (sk_cliente)
JOIN {{channel_scd3}} ch USING (sk_canal)
