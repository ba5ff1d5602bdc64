"""Declared schemas and column roles of the strike data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen columns of a strike row, in their documented order.
STRIKE_COLUMNS = [
    "lightning_id", "lightning_airport_id", "airport_alert_id", "date", "lon", "lat",
    "airport", "dist", "azimuth", "amplitude", "maxis", "icloud",
    "is_last_lightning_cloud_ground",
]

STRIKE_SCHEMA = T.StructType([
    T.StructField("lightning_id", T.LongType(), False),
    T.StructField("lightning_airport_id", T.LongType(), True),
    T.StructField("airport_alert_id", T.LongType(), True),
    T.StructField("date", T.TimestampType(), False),
    T.StructField("lon", T.DoubleType(), False),
    T.StructField("lat", T.DoubleType(), False),
    T.StructField("airport", T.StringType(), False),
    T.StructField("dist", T.DoubleType(), False),
    T.StructField("azimuth", T.DoubleType(), False),
    T.StructField("amplitude", T.DoubleType(), True),
    T.StructField("maxis", T.DoubleType(), True),
    T.StructField("icloud", T.BooleanType(), False),
    T.StructField("is_last_lightning_cloud_ground", T.BooleanType(), True),
])

# Columns a strike file must carry to be usable; the others are optional.
REQUIRED_COLUMNS = ["lightning_id", "date", "airport", "dist", "azimuth", "amplitude",
                    "icloud", "lon", "lat"]
OPTIONAL_COLUMNS = ["lightning_airport_id", "airport_alert_id", "maxis",
                    "is_last_lightning_cloud_ground"]

# Score columns: probability of NO ground strike within the horizon.
SCORE_COLUMNS = ["probas_10", "probas_15", "probas_30", "probas_15_3km"]

SITE_SCHEMA = T.StructType([
    T.StructField("airport", T.StringType(), False),
    T.StructField("lon", T.DoubleType(), False),
    T.StructField("lat", T.DoubleType(), False),
])
