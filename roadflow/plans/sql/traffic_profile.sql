-- Mean vehicle count per described sensor, UTC weekday (Sunday 1) and hour of publication.
WITH slots AS (
    SELECT sensor_id, descriptive_id,
           CAST(dayofweek(generated_date AT TIME ZONE 'UTC') + 1 AS INTEGER) AS week_day,
           CAST(hour(generated_date AT TIME ZONE 'UTC') AS INTEGER) AS hour,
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
)
SELECT s.sensor_id, s.descriptive_id, n.date, n.latitude, n.longitude, s.week_day, s.hour,
       s.avg_vehicles
FROM slots s JOIN newest n USING (sensor_id, descriptive_id)
