-- Maximal runs of failed reported minutes per sensor; unreported minutes do not break a run.
WITH minutes AS (
    SELECT sensor_id, descriptive_id, load_date, bool_or(failure_status = '1') AS failed
    FROM sensor_readings
    WHERE load_date IS NOT NULL AND sensor_id IS NOT NULL AND descriptive_id IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, sum(CASE WHEN coalesce(failed, false) THEN 0 ELSE 1 END) OVER (
        PARTITION BY sensor_id, descriptive_id ORDER BY load_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ok_before
    FROM minutes
)
SELECT sensor_id, descriptive_id, min(load_date) AS start, max(load_date) AS "end",
       count(*) AS failed_minutes
FROM marked WHERE failed
GROUP BY sensor_id, descriptive_id, ok_before
