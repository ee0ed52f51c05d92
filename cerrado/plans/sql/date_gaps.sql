WITH recent AS (SELECT location_id, date FROM facts WHERE date >= DATE '2024-12-31' - INTERVAL 30 DAY),
lagged AS (SELECT location_id, lag(date) OVER (PARTITION BY location_id ORDER BY date) AS gap_start, date AS gap_end
           FROM recent)
SELECT location_id, gap_start, gap_end, CAST(gap_end - gap_start AS INTEGER) AS gap_days
FROM lagged WHERE gap_end - gap_start > 1
