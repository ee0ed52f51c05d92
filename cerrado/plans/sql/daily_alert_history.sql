SELECT date, count(*) AS total_alertas, count(*) FILTER (WHERE severity = 'critical') AS criticos,
  count(*) FILTER (WHERE severity = 'high') AS altos
FROM alerts WHERE date >= DATE '2024-12-31' - INTERVAL 60 DAY GROUP BY date
