-- People per sensor and UTC day of load_date, described or not.
SELECT sensor_id, descriptive_id, CAST(load_date AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(sum(vehicles_number * CASE vehicle_class WHEN '1' THEN 1 WHEN '2' THEN 5 WHEN '3' THEN 7 WHEN '4' THEN 4 WHEN '5' THEN 50 END) AS BIGINT) AS people_count
FROM sensor_readings
WHERE load_date IS NOT NULL AND sensor_id IS NOT NULL AND descriptive_id IS NOT NULL
GROUP BY ALL
