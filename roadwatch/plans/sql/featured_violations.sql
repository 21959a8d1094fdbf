-- Cleaned rows with calendar features and grid cells (half away from zero on
-- the shortest decimal text of each coordinate).
SELECT *,
       CAST(hour(Timestamp_clean) AS INTEGER) AS Hour,
       CAST(dayofweek(Timestamp_clean) + 1 AS INTEGER) AS DayOfWeek,
       CAST(month(Timestamp_clean) AS INTEGER) AS Month,
       CAST(year(Timestamp_clean) AS INTEGER) AS Year,
       CAST(floor(hour(Timestamp_clean) / 3) AS BIGINT) AS ThreeHourWindow,
       CASE WHEN dayofweek(Timestamp_clean) IN (0, 6) THEN 1 ELSE 0 END AS Weekend,
       CAST(round(CAST(CAST(Latitude AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS LatGrid,
       CAST(round(CAST(CAST(Longitude AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS LonGrid,
       CAST(Timestamp_clean AS DATE) AS event_date
FROM cleaned
