-- Per description copy: sensors listed, added and removed compared with the previous copy.
WITH listed AS (
    SELECT DISTINCT sensor_id, descriptive_id, load_date FROM sensor_descriptions
    WHERE sensor_id IS NOT NULL AND descriptive_id IS NOT NULL AND load_date IS NOT NULL
), copies AS (
    SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS prev
    FROM (SELECT DISTINCT load_date FROM listed)
)
SELECT c.load_date,
       (SELECT count(*) FROM listed l WHERE l.load_date = c.load_date) AS sensors,
       (SELECT count(*) FROM listed l WHERE l.load_date = c.load_date AND NOT EXISTS (
            SELECT 1 FROM listed p WHERE p.load_date = c.prev AND p.sensor_id = l.sensor_id
              AND p.descriptive_id = l.descriptive_id)) AS added,
       (SELECT count(*) FROM listed p WHERE p.load_date = c.prev AND NOT EXISTS (
            SELECT 1 FROM listed l WHERE l.load_date = c.load_date AND p.sensor_id = l.sensor_id
              AND p.descriptive_id = l.descriptive_id)) AS removed
FROM copies c
