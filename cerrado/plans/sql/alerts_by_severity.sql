SELECT severity AS severidade, count(*) AS total
FROM alerts WHERE date >= DATE '2024-12-31' - INTERVAL 30 DAY GROUP BY severity
