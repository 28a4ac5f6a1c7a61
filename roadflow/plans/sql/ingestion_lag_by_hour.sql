-- Per feed and stamp hour: distinct files, files over 60 s late and the largest lag in seconds.
WITH stamped AS (
    SELECT *, feed_a AS feed,
           strptime(stamp, '%Y%m%d%H%M') AT TIME ZONE 'UTC' AS event_time
    FROM (
        SELECT *, regexp_extract(path, '^raw/(readings|descriptions)/(.*/)?(readings|descriptions)_([0-9]{12})\.json\.gz$', 1) AS feed_a,
                  regexp_extract(path, '^raw/(readings|descriptions)/(.*/)?(readings|descriptions)_([0-9]{12})\.json\.gz$', 3) AS feed_b,
                  regexp_extract(path, '^raw/(readings|descriptions)/(.*/)?(readings|descriptions)_([0-9]{12})\.json\.gz$', 4) AS stamp
        FROM archive_files
    )
    WHERE feed_a <> '' AND feed_a = feed_b AND try_strptime(stamp, '%Y%m%d%H%M') IS NOT NULL
), files AS (SELECT DISTINCT path, arrived_at, value, feed, event_time FROM stamped)
SELECT feed, date_trunc('hour', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS files,
       count(*) FILTER (WHERE arrived_at - event_time > INTERVAL 60 SECOND) AS late_files,
       CAST(max(floor((epoch_us(arrived_at) - epoch_us(event_time)) / 1e6)) AS BIGINT)
           AS max_lag_seconds
FROM files GROUP BY ALL
