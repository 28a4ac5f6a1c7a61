-- Weekday-hour slots with a profile mean per described sensor, and their share of 168.
WITH slots AS (
    SELECT sensor_id, descriptive_id,
           dayofweek(generated_date AT TIME ZONE 'UTC') AS wd,
           hour(generated_date AT TIME ZONE 'UTC') AS h,
           avg(vehicles_number) AS avg_vehicles
    FROM sensor_readings
    WHERE load_date IS NOT NULL AND sensor_id IS NOT NULL AND descriptive_id IS NOT NULL
    GROUP BY ALL
), described AS (
    SELECT DISTINCT sensor_id, descriptive_id FROM sensor_descriptions
    WHERE sensor_id IS NOT NULL AND descriptive_id IS NOT NULL
)
SELECT s.sensor_id, s.descriptive_id, count(*) AS slots, count(*) / 168.0 AS coverage
FROM slots s JOIN described USING (sensor_id, descriptive_id)
WHERE s.avg_vehicles IS NOT NULL AND s.wd IS NOT NULL
GROUP BY s.sensor_id, s.descriptive_id
