WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location_id, date ORDER BY _extracted_at DESC, id DESC) AS rn_last,
            row_number() OVER (PARTITION BY location_id, date ORDER BY _extracted_at, id) AS rn_first
  FROM weather_daily),
resolved AS (
  SELECT l.id, l.location_id, l.date, f.latitude, f.longitude, l.temperature_2m_max, l.temperature_2m_min,
         l.precipitation_sum, l.rain_sum, l.wind_speed_10m_max, l.sunrise, l.sunset, l.uv_index_max, l._extracted_at
  FROM ranked l JOIN ranked f ON l.location_id = f.location_id AND l.date = f.date AND f.rn_first = 1
  WHERE l.rn_last = 1),
staged AS (
  SELECT location_id, date, temperature_2m_max AS temp_max_c, temperature_2m_min AS temp_min_c,
         CAST((temperature_2m_max + temperature_2m_min) / 2 AS DECIMAL(6,3)) AS temp_avg_c,
         precipitation_sum AS precipitation_mm, rain_sum AS rain_mm, wind_speed_10m_max AS wind_speed_max_kmh,
         uv_index_max, sunrise AS sunrise_at, sunset AS sunset_at, _extracted_at
  FROM resolved WHERE date IS NOT NULL AND location_id IS NOT NULL),
rolled AS (
  SELECT *,
    sum(temp_avg_c) OVER w AS t_sum, count(temp_avg_c) OVER w AS t_n,
    sum(precipitation_mm) OVER w AS p_sum, count(precipitation_mm) OVER w AS p_n
  FROM staged WINDOW w AS (PARTITION BY location_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)),
num AS (
  SELECT *,
    CAST(temp_avg_c * 1000 AS HUGEINT) * t_n - CAST(t_sum * 1000 AS HUGEINT) AS t_num,
    CAST(precipitation_mm * 100 AS HUGEINT) * p_n - CAST(p_sum * 100 AS HUGEINT) AS p_num
  FROM rolled)
SELECT n.date, year(n.date) AS year, month(n.date) AS month, day(n.date) AS day,
  strftime(n.date, '%Y-%m') AS year_month, dayofweek(n.date) AS day_of_week,
  dayofweek(n.date) IN (0, 6) AS is_weekend, quarter(n.date) AS quarter,
  n.location_id, s.city_name, s.state_name, s.state_code, s.country, s.region, s.latitude, s.longitude, s.altitude_m,
  n.temp_max_c, n.temp_min_c, n.temp_avg_c,
  CAST(n.temp_max_c - n.temp_min_c AS DECIMAL(6,2)) AS temp_amplitude_c,
  CAST(sign(t_num) * ((2 * abs(t_num) + 10 * t_n) // (20 * t_n)) AS DECIMAL(20,0)) / 100 AS temp_anomaly_c,
  CASE WHEN t_n > 0 THEN CAST(t_sum AS DOUBLE) / t_n END AS temp_avg_30d_c,
  n.precipitation_mm, n.rain_mm,
  CASE WHEN p_n > 0 THEN CAST(p_sum AS DOUBLE) / p_n END AS precip_avg_30d_mm,
  CAST(sign(p_num) * ((2 * abs(p_num) + p_n) // (2 * p_n)) AS DECIMAL(20,0)) / 100 AS precip_anomaly_mm,
  CASE WHEN n.precipitation_mm = 0 THEN 'dry' WHEN n.precipitation_mm < 5 THEN 'light'
       WHEN n.precipitation_mm < 20 THEN 'moderate' WHEN n.precipitation_mm < 50 THEN 'heavy' ELSE 'extreme' END AS precipitation_class,
  n.wind_speed_max_kmh, n.uv_index_max,
  CASE WHEN n.uv_index_max < 3 THEN 'low' WHEN n.uv_index_max < 6 THEN 'moderate' WHEN n.uv_index_max < 8 THEN 'high'
       WHEN n.uv_index_max < 11 THEN 'very_high' ELSE 'extreme' END AS uv_risk_level,
  n.sunrise_at, n.sunset_at,
  (epoch_us(n.sunset_at) - epoch_us(n.sunrise_at)) / 3600000000.0 AS daylight_hours,
  n._extracted_at
FROM num n LEFT JOIN weather_sites s USING (location_id)
