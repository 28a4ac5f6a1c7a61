-- Vehicles and rows per sensor, load hour and vehicle class.
SELECT sensor_id, descriptive_id, hour_key, vehicle_class,
       CAST(sum(vehicles_number) AS BIGINT) AS vehicles, count(*) AS rows
FROM sensor_readings
WHERE hour_key IS NOT NULL AND sensor_id IS NOT NULL AND descriptive_id IS NOT NULL
GROUP BY ALL
