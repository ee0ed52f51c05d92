SELECT date, location_id, city_name, precipitation_mm, precip_avg_30d_mm, precip_anomaly_mm
FROM facts WHERE region = 'Litoral' AND date >= DATE '2024-12-31' - INTERVAL 60 DAY AND abs(precip_anomaly_mm) > 5
ORDER BY abs(precip_anomaly_mm) DESC, date, location_id LIMIT 50
