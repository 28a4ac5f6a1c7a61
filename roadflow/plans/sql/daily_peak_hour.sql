WITH hours AS (
    SELECT sensor_id, descriptive_id,
           CAST(CAST(generated_date AS TIMESTAMPTZ) AT TIME ZONE 'Europe/Brussels' AS DATE) AS day,
           CAST(date_part('hour', CAST(generated_date AS TIMESTAMPTZ) AT TIME ZONE 'Europe/Brussels') AS INTEGER) AS hour,
           SUM(vehicles_number) AS vehicles
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND descriptive_id IS NOT NULL AND generated_date IS NOT NULL
      AND vehicles_number IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, SUM(vehicles) OVER sensor_day AS day_vehicles,
           ROW_NUMBER() OVER (PARTITION BY sensor_id, descriptive_id, day ORDER BY vehicles DESC, hour) AS place
    FROM hours
    WINDOW sensor_day AS (PARTITION BY sensor_id, descriptive_id, day)
)
SELECT sensor_id, descriptive_id, day, hour AS peak_hour, vehicles AS peak_vehicles, day_vehicles,
       vehicles / day_vehicles AS peak_share
FROM ranked
WHERE place = 1 AND day_vehicles <> 0
