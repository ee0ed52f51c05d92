SELECT row_number() OVER (ORDER BY id_cliente) AS sk_cliente, id_cliente, nome, tipo, cidade, estado, pais
FROM buyer_accounts
