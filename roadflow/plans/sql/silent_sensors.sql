-- Described sensors whose last reading is more than 24 hours before the newest reading, or absent.
WITH described AS (
    SELECT DISTINCT sensor_id, descriptive_id FROM sensor_descriptions
    WHERE sensor_id IS NOT NULL AND descriptive_id IS NOT NULL
), last AS (
    SELECT sensor_id, descriptive_id, max(load_date) AS last_reading FROM sensor_readings
    WHERE load_date IS NOT NULL AND sensor_id IS NOT NULL AND descriptive_id IS NOT NULL
    GROUP BY ALL
)
SELECT d.sensor_id, d.descriptive_id, l.last_reading
FROM described d LEFT JOIN last l USING (sensor_id, descriptive_id)
WHERE l.last_reading IS NULL
   OR l.last_reading < (SELECT max(load_date) FROM sensor_readings) - INTERVAL 24 HOUR
