WITH minutes AS (
    SELECT sensor_id, descriptive_id, load_date, SUM(vehicles_number) AS vehicles,
           SUM(vehicles_number * arithmetic_average_speed) AS distance
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND descriptive_id IS NOT NULL AND load_date IS NOT NULL
      AND vehicles_number > 0 AND isfinite(arithmetic_average_speed)
    GROUP BY ALL
), speeds AS (
    SELECT sensor_id, descriptive_id, load_date, distance / vehicles AS speed,
           SUM(distance) OVER sensor / SUM(vehicles) OVER sensor AS usual_speed
    FROM minutes
    WINDOW sensor AS (PARTITION BY sensor_id, descriptive_id)
), marked AS (
    SELECT *, COUNT(*) FILTER (WHERE speed >= 0.7 * usual_speed) OVER (
               PARTITION BY sensor_id, descriptive_id ORDER BY load_date) AS normal_before
    FROM speeds
)
SELECT sensor_id, descriptive_id, MIN(load_date) AS start, MAX(load_date) AS "end",
       COUNT(*) AS slow_minutes, MIN(speed) AS lowest_speed, MIN(usual_speed) AS usual_speed
FROM marked
WHERE speed < 0.7 * usual_speed
GROUP BY sensor_id, descriptive_id, normal_before
