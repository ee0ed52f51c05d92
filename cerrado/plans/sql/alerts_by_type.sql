SELECT alert_type AS tipo_alerta, count(*) AS total,
  count(*) FILTER (WHERE severity = 'critical') AS criticos, count(*) FILTER (WHERE severity = 'high') AS altos,
  count(*) FILTER (WHERE severity = 'medium') AS medios, count(*) FILTER (WHERE severity = 'low') AS baixos
FROM alerts WHERE date >= DATE '2024-12-31' - INTERVAL 30 DAY GROUP BY alert_type
