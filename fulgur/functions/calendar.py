"""Calendar parts of a UTC timestamp: year, month, hour, season, cyclic forms."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season names as the models were trained with them (French, NFC).
WINTER, SPRING, SUMMER, AUTUMN = "Hiver", "Printemps", "Été", "Automne"


def season_of(month: Column) -> Column:
    """December-February winter, March-May spring, June-August summer, else autumn."""
    return (F.when(month.isin(12, 1, 2), F.lit(WINTER))
            .when(month.isin(3, 4, 5), F.lit(SPRING))
            .when(month.isin(6, 7, 8), F.lit(SUMMER))
            .otherwise(F.lit(AUTUMN)))


def calendar_columns(ts: Column) -> list:
    """year, month, hour, mois_annee ('YYYY-MM'), season and the cyclic
    encodings of hour (period 24) and month (period 12). Times are read in the
    session time zone, which the jobs pin to UTC."""
    month = F.month(ts)
    hour = F.hour(ts)
    two_pi = 2.0 * math.pi
    return [
        F.year(ts).alias("year"), month.alias("month"), hour.alias("hour"),
        F.date_format(ts, "yyyy-MM").alias("mois_annee"),
        season_of(month).alias("season"),
        F.sin(F.lit(two_pi) * hour / F.lit(24.0)).alias("hour_sin"),
        F.cos(F.lit(two_pi) * hour / F.lit(24.0)).alias("hour_cos"),
        F.sin(F.lit(two_pi) * month / F.lit(12.0)).alias("month_sin"),
        F.cos(F.lit(two_pi) * month / F.lit(12.0)).alias("month_cos"),
    ]
