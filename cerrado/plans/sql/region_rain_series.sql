SELECT date, location_id, city_name, precipitation_mm, precipitation_class, precip_avg_30d_mm, precip_anomaly_mm
FROM facts WHERE region = 'Litoral' AND date >= DATE '2024-12-31' - INTERVAL 90 DAY
