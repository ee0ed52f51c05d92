SELECT location_id, date, count(*) AS n FROM weather_daily GROUP BY location_id, date HAVING count(*) > 1
