-- Mean hourly audience per described sensor, UTC weekday (Sunday 1) and hour.
WITH people AS (
    SELECT sensor_id, descriptive_id, hour_key,
           CAST(sum(vehicles_number * CASE vehicle_class WHEN '1' THEN 1 WHEN '2' THEN 5 WHEN '3' THEN 7 WHEN '4' THEN 4 WHEN '5' THEN 50 END) AS BIGINT) AS people_count
    FROM sensor_readings
    WHERE hour_key IS NOT NULL AND sensor_id IS NOT NULL AND descriptive_id IS NOT NULL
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
), audience AS (
    SELECT p.sensor_id, p.descriptive_id, n.latitude, n.longitude, p.people_count,
           strptime(p.hour_key, '%Y%m%d%H') AS date_utc
    FROM people p JOIN newest n USING (sensor_id, descriptive_id)
    WHERE p.people_count IS NOT NULL
)
SELECT sensor_id, descriptive_id, latitude, longitude,
       CAST(dayofweek(date_utc) + 1 AS INTEGER) AS week_day, CAST(hour(date_utc) AS INTEGER) AS hour,
       avg(people_count) AS avg_people, count(*) AS hours
FROM audience GROUP BY ALL
