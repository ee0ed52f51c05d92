SELECT date,
  CAST(sign(sum(temp_max_c)) * ((2 * abs(CAST(sum(temp_max_c) * 100 AS HUGEINT)) * 10 + count(temp_max_c) * 100)
       // NULLIF(2 * count(temp_max_c) * 100, 0)) AS DECIMAL(30,0)) * 0.1 AS temp_max,
  CAST(sign(sum(temp_avg_c)) * ((2 * abs(CAST(sum(temp_avg_c) * 1000 AS HUGEINT)) * 10 + count(temp_avg_c) * 1000)
       // NULLIF(2 * count(temp_avg_c) * 1000, 0)) AS DECIMAL(30,0)) * 0.1 AS temp_media,
  CAST(sign(sum(temp_min_c)) * ((2 * abs(CAST(sum(temp_min_c) * 100 AS HUGEINT)) * 10 + count(temp_min_c) * 100)
       // NULLIF(2 * count(temp_min_c) * 100, 0)) AS DECIMAL(30,0)) * 0.1 AS temp_min
FROM facts WHERE date >= DATE '2024-12-31' - INTERVAL 30 DAY GROUP BY date
