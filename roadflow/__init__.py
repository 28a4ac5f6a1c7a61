"""Road-sensor telemetry analytics on Spark.

Counting loops on roads publish, every minute, vehicle counts per vehicle class
("readings"); a configuration feed publishes where each loop is ("descriptions").
This package turns the polled feeds into an archive of JSON snapshots, lands and
flattens them into typed tables, and computes the curated results a traffic team
uses: weekday-by-hour traffic profiles, hourly audience estimates, sensor health
and live deviation from normal traffic.

Layout:

* ``functions`` - column expressions (UTC time fields, archive paths, class weights,
  snapshot parsing).
* ``sources`` - readers for the staged tables, the raw archive and the poll log.
* ``operators`` - reusable DataFrame operators (newest row per key, interval join,
  insert-only and upsert merges, arrival-time clamps).
* ``plans`` - the batch jobs, one function per result.
* ``streaming`` - the live queries and the incremental refresh jobs.
* ``jobs`` - one entry point per result taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
