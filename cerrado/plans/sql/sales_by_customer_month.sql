SELECT nome_cliente, ano, mes, sum(valor_venda) AS total_vendas, CAST(sum(quantidade) AS BIGINT) AS total_quantidade
FROM {{sales_star}} GROUP BY nome_cliente, ano, mes
