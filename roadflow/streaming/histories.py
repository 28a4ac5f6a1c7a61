"""Histories kept from streams: where each sensor stood, and alerts on its health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadflow.operators.histories import History
from roadflow.schemas import SENSOR_KEY, STAGED_DESCRIPTIONS
from roadflow.streaming.live import reading_sensors
from roadflow.streaming.runner import start

PLACE = (
    "rough_textual_description", "road_id", "local_processing_unit", "lane", "reference_point",
    "coord_x_belge_1972", "coord_y_belge_1972", "longitude", "latitude",
)
# Health flags of a reading and the text that means trouble; the other of "0" and "1" means well.
BAD_TEXT = {"failure_status": "1", "availability": "0", "data_regularity": "0", "recent_data": "0"}
FLAG_KEY = (*SENSOR_KEY, "flag")
FLAG_TYPES = T.StructType([
    *[T.StructField(k, T.StringType()) for k in FLAG_KEY],
    T.StructField("changed_at", T.TimestampType()), T.StructField("bad", T.BooleanType()),
])


def sensor_history(folder: str) -> History:
    return History(f"{folder}/sensor_history", SENSOR_KEY, "load_date", PLACE, order=("process_date",))


def track_sensors(descriptions: DataFrame, folder: str, drain: bool = True) -> StreamingQuery:
    """Start taking new description copies into the sensor history under ``folder``."""
    return start(descriptions, "sensor_history", f"{folder}/_checkpoints/sensor_history",
                 foreach_batch=sensor_history(folder).take_in, drain=drain)


def sensor_versions(spark, folder: str) -> DataFrame:
    """Every version of each sensor's description with its period of validity.

    ``valid_to`` is null for the version that still holds.
    """
    versions = sensor_history(folder).read(spark, STAGED_DESCRIPTIONS).withColumnRenamed("load_date", "valid_from")
    following = F.lead("valid_from").over(Window.partitionBy(*SENSOR_KEY).orderBy("valid_from"))
    return versions.select(*SENSOR_KEY, "valid_from", following.alias("valid_to"), *PLACE)


def health_flags(archive: DataFrame) -> DataFrame:
    """What readings files say of each sensor's health flags: one row per element and flag that says anything."""
    column_of = {"recent_data": "update_rate"}
    said = F.array(*[
        F.struct(F.lit(flag).alias("flag"), F.when(F.col(column_of.get(flag, flag)).isin("0", "1"), F.col(column_of.get(flag, flag)) == bad).alias("bad"))
        for flag, bad in BAD_TEXT.items()
    ])
    sensors = reading_sensors(archive).select(*SENSOR_KEY, F.col("reading_time").alias("changed_at"), F.explode(said).alias("said"))
    return sensors.select(*SENSOR_KEY, "said.flag", "changed_at", "said.bad").where("bad is not null")


def flag_history(folder: str) -> History:
    """One bad element makes a minute bad: true is the greater value."""
    return History(f"{folder}/flag_history", FLAG_KEY, "changed_at", ("bad",))


def watch_health(archive: DataFrame, folder: str, drain: bool = True) -> StreamingQuery:
    """Start turning archived readings into health alerts under ``folder``.

    The query keeps no watermark: a file that comes late corrects the alerts it affects.
    """
    def take_in(batch: DataFrame, batch_id: int) -> None:
        flag_history(folder).take_in(health_flags(batch), batch_id)

    return start(archive, "health_alerts", f"{folder}/_checkpoints/health_alerts", foreach_batch=take_in, drain=drain)


def health_alerts(spark, folder: str) -> DataFrame:
    """When each health flag was raised and cleared; a flag counts as good until it is first raised."""
    states = flag_history(folder).read(spark, FLAG_TYPES)
    first = F.min("changed_at").over(Window.partitionBy(*FLAG_KEY))
    alerts = states.withColumn("_first", first).where(F.col("bad") | (F.col("changed_at") > F.col("_first")))
    return alerts.select(*FLAG_KEY, "changed_at", F.when(F.col("bad"), "raised").otherwise("cleared").alias("state"))
