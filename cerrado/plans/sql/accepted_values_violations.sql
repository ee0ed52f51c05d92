SELECT 'raw_hourly' AS model, 'location_id' AS column_name, location_id AS value, count(*) AS n
FROM weather_hourly h WHERE location_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM weather_sites s WHERE s.location_id = h.location_id)
GROUP BY location_id
UNION ALL
SELECT 'facts', 'precipitation_class', precipitation_class, count(*) FROM facts
WHERE precipitation_class NOT IN ('dry', 'light', 'moderate', 'heavy', 'extreme') GROUP BY precipitation_class
UNION ALL
SELECT 'facts', 'uv_risk_level', uv_risk_level, count(*) FROM facts
WHERE uv_risk_level NOT IN ('low', 'moderate', 'high', 'very_high', 'extreme') GROUP BY uv_risk_level
UNION ALL
SELECT 'alerts', 'alert_type', alert_type, count(*) FROM alerts
WHERE alert_type NOT IN ('extreme_heat', 'frost', 'heavy_rain', 'high_winds', 'extreme_uv', 'heat_anomaly',
                         'cold_anomaly', 'precip_anomaly') GROUP BY alert_type
UNION ALL
SELECT 'alerts', 'severity', severity, count(*) FROM alerts
WHERE severity NOT IN ('critical', 'high', 'medium', 'low') GROUP BY severity
