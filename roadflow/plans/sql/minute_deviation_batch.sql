-- Per sensor and poll minute: mean class count minus the mean of the sensor's profile rows.
WITH slots AS (
    SELECT sensor_id, descriptive_id,
           dayofweek(generated_date AT TIME ZONE 'UTC') AS wd, hour(generated_date AT TIME ZONE 'UTC') AS h,
           avg(vehicles_number) AS avg_vehicles
    FROM sensor_readings
    WHERE load_date IS NOT NULL AND sensor_id IS NOT NULL AND descriptive_id IS NOT NULL
    GROUP BY ALL
), newest AS (
    SELECT sensor_id, descriptive_id, load_date AS date, latitude, longitude, lane
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY sensor_id, descriptive_id
            ORDER BY load_date DESC NULLS LAST, latitude DESC NULLS LAST,
                     longitude DESC NULLS LAST, lane DESC NULLS LAST) AS rn
        FROM sensor_descriptions
        WHERE sensor_id IS NOT NULL AND descriptive_id IS NOT NULL
    ) WHERE rn = 1
), weekly AS (
    SELECT s.sensor_id, s.descriptive_id, avg(s.avg_vehicles) AS avg_weekly
    FROM slots s JOIN newest n USING (sensor_id, descriptive_id) GROUP BY ALL
), minute AS (
    SELECT sensor_id, descriptive_id, load_date, avg(vehicles_number) AS total_vehicles
    FROM sensor_readings
    WHERE load_date IS NOT NULL AND sensor_id IS NOT NULL AND descriptive_id IS NOT NULL
    GROUP BY ALL
)
SELECT m.sensor_id, m.descriptive_id, m.load_date, n.lane, n.latitude, n.longitude,
       m.total_vehicles, w.avg_weekly, m.total_vehicles - w.avg_weekly AS traffic_status
FROM minute m JOIN weekly w USING (sensor_id, descriptive_id)
JOIN newest n USING (sensor_id, descriptive_id)
WHERE n.lane IS NOT NULL AND n.latitude IS NOT NULL AND n.longitude IS NOT NULL
