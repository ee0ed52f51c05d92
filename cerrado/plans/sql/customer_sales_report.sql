SELECT categoria, nome_produto, ano, mes, sum(valor_venda) AS total_valor_venda,
  CAST(sum(quantidade) AS INTEGER) AS total_quantidade
FROM {{sales_star}} WHERE ano = 2024 GROUP BY categoria, nome_produto, ano, mes
