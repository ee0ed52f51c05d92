WITH c AS (SELECT precipitation_class AS classe, count(*) AS dias FROM facts
           WHERE region = 'Litoral' AND date >= DATE '2024-12-31' - INTERVAL 90 DAY GROUP BY precipitation_class)
SELECT classe, dias,
  CAST((2 * dias * 1000 + sum(dias) OVER ()) // (2 * sum(dias) OVER ()) AS DOUBLE) / 10 AS percentual
FROM c
