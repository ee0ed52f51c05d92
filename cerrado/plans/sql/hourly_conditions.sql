SELECT location_id, "timestamp" AS observed_at,
  round(CAST(temperature_2m AS DECIMAL(18,4)) * 9 / 5 + 32, 2) AS temperature_f,
  CASE WHEN wind_speed_10m < 1 THEN 0 WHEN wind_speed_10m < 6 THEN 1 WHEN wind_speed_10m < 12 THEN 2
       WHEN wind_speed_10m < 20 THEN 3 WHEN wind_speed_10m < 29 THEN 4 WHEN wind_speed_10m < 39 THEN 5
       WHEN wind_speed_10m < 50 THEN 6 WHEN wind_speed_10m < 62 THEN 7 WHEN wind_speed_10m < 75 THEN 8
       WHEN wind_speed_10m < 89 THEN 9 WHEN wind_speed_10m < 103 THEN 10 WHEN wind_speed_10m < 118 THEN 11
       ELSE 12 END AS beaufort,
  CASE weather_code WHEN 0 THEN 'Clear sky' WHEN 1 THEN 'Mainly clear' WHEN 2 THEN 'Partly cloudy'
       WHEN 3 THEN 'Overcast' WHEN 45 THEN 'Fog' WHEN 48 THEN 'Icy fog' WHEN 51 THEN 'Light drizzle'
       WHEN 53 THEN 'Moderate drizzle' WHEN 55 THEN 'Dense drizzle' WHEN 61 THEN 'Slight rain'
       WHEN 63 THEN 'Moderate rain' WHEN 65 THEN 'Heavy rain' WHEN 71 THEN 'Slight snow' WHEN 73 THEN 'Moderate snow'
       WHEN 75 THEN 'Heavy snow' WHEN 77 THEN 'Snow grains' WHEN 80 THEN 'Slight showers'
       WHEN 81 THEN 'Moderate showers' WHEN 82 THEN 'Violent showers' WHEN 85 THEN 'Slight snow showers'
       WHEN 86 THEN 'Heavy snow showers' WHEN 95 THEN 'Thunderstorm' WHEN 96 THEN 'Thunderstorm with hail'
       WHEN 99 THEN 'Thunderstorm with heavy hail' ELSE 'Unknown' END AS weather_label
FROM {{upsert_hourly}} WHERE "timestamp" IS NOT NULL AND location_id IS NOT NULL
