SELECT uv_risk_level AS nivel_uv, count(*) AS dias,
  CAST(sign(sum(uv_index_max)) * ((2 * abs(CAST(sum(uv_index_max) * 100 AS HUGEINT)) * 10 + count(uv_index_max) * 100)
       // NULLIF(2 * count(uv_index_max) * 100, 0)) AS DECIMAL(30,0)) * 0.1 AS uv_medio
FROM facts
WHERE location_id = (SELECT location_id FROM facts GROUP BY location_id ORDER BY count(*) DESC, location_id LIMIT 1)
  AND date >= DATE '2024-12-31' - INTERVAL 90 DAY
GROUP BY uv_risk_level
