-- Sensor ids listed under two or more descriptive ids, with first and last sighting per id.
WITH seen AS (
    SELECT sensor_id, descriptive_id, min(load_date) AS first_seen, max(load_date) AS last_seen,
           count(DISTINCT load_date) AS copies
    FROM sensor_descriptions
    WHERE sensor_id IS NOT NULL AND descriptive_id IS NOT NULL AND load_date IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM seen
WHERE sensor_id IN (SELECT sensor_id FROM seen GROUP BY sensor_id HAVING count(*) >= 2)
