SELECT location_id, city_name, state_code, region, temp_avg_c, temp_anomaly_c, temp_avg_30d_c
FROM facts WHERE date = (SELECT max(date) FROM facts)
