SELECT city_name, state_code, max(date) AS ultima_data, max(_extracted_at) AS ultima_coleta
FROM facts GROUP BY city_name, state_code
ORDER BY ultima_coleta DESC, city_name NULLS FIRST, state_code NULLS FIRST LIMIT 10
