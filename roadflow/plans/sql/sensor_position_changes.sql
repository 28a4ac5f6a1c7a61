-- Copies whose (latitude, longitude) differs from the sensor's previous copy.
WITH copies AS (
    SELECT DISTINCT sensor_id, descriptive_id, load_date, latitude, longitude
    FROM sensor_descriptions
    WHERE sensor_id IS NOT NULL AND descriptive_id IS NOT NULL AND load_date IS NOT NULL
      AND latitude IS NOT NULL AND longitude IS NOT NULL
), prev AS (
    SELECT *, lag(latitude) OVER w AS old_latitude, lag(longitude) OVER w AS old_longitude
    FROM copies
    WINDOW w AS (PARTITION BY sensor_id, descriptive_id ORDER BY load_date, latitude, longitude)
)
SELECT sensor_id, descriptive_id, load_date AS changed_at, old_latitude, old_longitude,
       latitude AS new_latitude, longitude AS new_longitude
FROM prev
WHERE old_latitude IS NOT NULL AND (old_latitude <> latitude OR old_longitude <> longitude)
