"""Table schemas and the wire shapes of the two feeds.

Feed documents use Dutch element names; the staged tables use English names.
The mappings below are the single place where one becomes the other.
"""

from __future__ import annotations

from pyspark.sql import types as T

SENSOR_KEY = ("sensor_id", "descriptive_id")

ARCHIVE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LANDING = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("process_date", T.TimestampType()),
    T.StructField("load_date", T.TimestampType()),
    T.StructField("hour_key", T.StringType()),
])

LINEAGE = ("source_file", "process_date", "load_date", "hour_key")

# Staged readings: (staged name, path in the document, kind).  The path is taken from
# the root ("root"), the sensor element ("sensor"), its computed block ("sensor" with a
# dotted path) or the vehicle-class element ("class").  Kinds: text, time, long, double.
READING_FIELDS = (
    ("generated_date", "root", "tijd_publicatie", "time"),
    ("last_modified", "root", "tijd_laatste_config_wijziging", "time"),
    ("sensor_id", "sensor", "@unieke_id", "text"),
    ("descriptive_id", "sensor", "@beschrijvende_id", "text"),
    ("local_processing_unit", "sensor", "lve_nr", "text"),
    ("observation_time", "sensor", "tijd_waarneming", "time"),
    ("measurement_date", "sensor", "tijd_laatst_gewijzigd", "time"),
    ("recent_data", "sensor", "actueel_publicatie", "text"),
    ("availability", "sensor", "beschikbaar", "text"),
    ("failure_status", "sensor", "defect", "text"),
    ("data_regularity", "sensor", "geldig", "text"),
    ("vehicle_class", "class", "@klasse_id", "text"),
    ("vehicles_number", "class", "verkeersintensiteit", "long"),
    ("arithmetic_average_speed", "class", "voertuigsnelheid_rekenkundig", "double"),
    ("harmonic_average_speed", "class", "voertuigsnelheid_harmonisch", "double"),
    ("occupancy", "sensor", "rekendata.bezettingsgraad", "double"),
    ("availability_degree", "sensor", "rekendata.beschikbaarheidsgraad", "double"),
    ("average_speed", "sensor", "rekendata.onrustigheid", "double"),
)

DESCRIPTION_FIELDS = (
    ("last_modified", "root", "tijd_laatste_config_wijziging", "time"),
    ("sensor_id", "sensor", "@unieke_id", "text"),
    ("descriptive_id", "sensor", "beschrijvende_id", "text"),
    ("rough_textual_description", "sensor", "volledige_naam", "text"),
    ("road_id", "sensor", "Ident_8", "text"),
    ("local_processing_unit", "sensor", "lve_nr", "text"),
    ("lane", "sensor", "Rijstrook", "text"),
    ("reference_point", "sensor", "Kmp_Rsys", "text"),
    ("coord_x_belge_1972", "sensor", "X_coord_EPSG_31370", "text"),
    ("coord_y_belge_1972", "sensor", "Y_coord_EPSG_31370", "text"),
    ("longitude", "sensor", "lengtegraad_EPSG_4326", "text"),
    ("latitude", "sensor", "breedtegraad_EPSG_4326", "text"),
)

ROOT_OF_FEED = {"readings": "miv", "descriptions": "mivconfig"}

_KIND_TYPE = {
    "text": T.StringType(),
    "time": T.TimestampType(),
    "long": T.LongType(),
    "double": T.DoubleType(),
}


def _staged(fields) -> T.StructType:
    lineage = [f for f in LANDING.fields if f.name != "value"]
    return T.StructType(lineage + [T.StructField(n, _KIND_TYPE[k]) for n, _, _, k in fields])


STAGED_READINGS = _staged(READING_FIELDS)
STAGED_DESCRIPTIONS = _staged(DESCRIPTION_FIELDS)

READINGS_KEY = ("load_date", "sensor_id", "descriptive_id", "vehicle_class")
DESCRIPTIONS_KEY = ("load_date", "sensor_id", "descriptive_id")
