"""Schemas, level names and band limits shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

#: The 13-field observation record carried by each message, every field nullable.
OBSERVATION_SCHEMA = T.StructType([
    T.StructField("main", T.StructType([
        T.StructField("temp", T.FloatType()),
        T.StructField("humidity", T.FloatType()),
        T.StructField("temp_min", T.FloatType()),
        T.StructField("temp_max", T.FloatType()),
        T.StructField("pressure", T.IntegerType()),
        T.StructField("sea_level", T.IntegerType()),
        T.StructField("grnd_level", T.IntegerType()),
    ])),
    T.StructField("visibility", T.IntegerType()),
    T.StructField("wind", T.StructType([
        T.StructField("speed", T.FloatType()),
        T.StructField("deg", T.IntegerType()),
        T.StructField("gust", T.FloatType()),
    ])),
    T.StructField("rain", T.MapType(T.StringType(), T.FloatType())),
    T.StructField("clouds", T.StructType([T.StructField("all", T.IntegerType())])),
    T.StructField("weather", T.ArrayType(T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("main", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("icon", T.StringType()),
    ]))),
    T.StructField("coord", T.StructType([
        T.StructField("lon", T.FloatType()),
        T.StructField("lat", T.FloatType()),
    ])),
    T.StructField("dt", T.IntegerType()),
    T.StructField("sys", T.StructType([
        T.StructField("type", T.IntegerType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("sunrise", T.IntegerType()),
        T.StructField("sunset", T.IntegerType()),
    ])),
    T.StructField("timezone", T.IntegerType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("cod", T.IntegerType()),
])

OBSERVATION_FIELDS = [f.name for f in OBSERVATION_SCHEMA.fields]

#: Envelope of a record read from the message topic, in the connector's column order.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

#: Danger levels from lowest to highest, with the upper (exclusive) index limit
#: of each band; the last band is open and also takes NaN.
LEVEL_BANDS = [
    ("Low", 11.2),
    ("Moderate", 21.3),
    ("High", 38.0),
    ("Very-High", 50.0),
    ("Extreme", None),
]
LEVELS = [name for name, _ in LEVEL_BANDS]

#: Levels that raise a fire alert, as the alert feed uses them by default.
ALERT_LEVELS = ("Extreme", "Very-High", "High")
