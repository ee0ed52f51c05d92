SELECT categoria, sum(valor_venda) AS total_vendas, CAST(sum(quantidade) AS BIGINT) AS total_quantidade, ano
FROM {{sales_star}} GROUP BY categoria, ano
