-- Per roadside unit and UTC day: distinct sensors, vehicles, people and failed rows.
SELECT local_processing_unit, CAST(load_date AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT CASE WHEN sensor_id IS NOT NULL AND descriptive_id IS NOT NULL
                           THEN struct_pack(a := sensor_id, b := descriptive_id) END) AS sensors,
       CAST(sum(vehicles_number) AS BIGINT) AS vehicles,
       CAST(sum(vehicles_number * CASE vehicle_class WHEN '1' THEN 1 WHEN '2' THEN 5 WHEN '3' THEN 7 WHEN '4' THEN 4 WHEN '5' THEN 50 END) AS BIGINT) AS people,
       count(*) FILTER (WHERE failure_status = '1') AS failed_rows
FROM sensor_readings
WHERE load_date IS NOT NULL AND local_processing_unit IS NOT NULL
GROUP BY ALL
