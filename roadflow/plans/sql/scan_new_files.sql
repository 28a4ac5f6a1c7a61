-- Paths first stored after 2026-03-09 00:00 UTC, once, with their earliest arrival.
WITH seen AS (
    SELECT DISTINCT path FROM archive_files WHERE arrived_at <= TIMESTAMPTZ '2026-03-09 00:00:00+00'
), later AS (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_at, value) AS rn
    FROM archive_files
    WHERE arrived_at > TIMESTAMPTZ '2026-03-09 00:00:00+00' AND path NOT IN (SELECT path FROM seen)
)
SELECT path, arrived_at, value FROM later WHERE rn = 1
