SELECT location_id, count(*) AS linhas, max(_extracted_at) AS ultima_extracao
FROM weather_daily GROUP BY location_id
