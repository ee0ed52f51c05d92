SELECT count(*) AS total_alertas FROM alerts WHERE date >= DATE '2024-12-31' - INTERVAL 7 DAY
