-- People per road, lane and hour over described sensors (road and lane of the newest description).
WITH people AS (
    SELECT sensor_id, descriptive_id, hour_key,
           CAST(sum(vehicles_number * CASE vehicle_class WHEN '1' THEN 1 WHEN '2' THEN 5
                WHEN '3' THEN 7 WHEN '4' THEN 4 WHEN '5' THEN 50 END) AS BIGINT) AS people_count
    FROM sensor_readings
    WHERE hour_key IS NOT NULL AND sensor_id IS NOT NULL AND descriptive_id IS NOT NULL
    GROUP BY ALL
), place AS (
    SELECT sensor_id, descriptive_id, road_id, lane FROM (
        SELECT *, row_number() OVER (PARTITION BY sensor_id, descriptive_id
                                     ORDER BY load_date DESC NULLS LAST, road_id DESC NULLS LAST,
                                              lane DESC NULLS LAST) AS rn
        FROM sensor_descriptions WHERE sensor_id IS NOT NULL AND descriptive_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT l.road_id, l.lane, p.hour_key, strptime(p.hour_key, '%Y%m%d%H') AT TIME ZONE 'UTC' AS date,
       CAST(sum(p.people_count) AS BIGINT) AS people_count, count(*) AS sensors
FROM people p JOIN place l USING (sensor_id, descriptive_id)
GROUP BY l.road_id, l.lane, p.hour_key
