"""Placing establishments in municipalities, states and macro-regions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.registry import (
    MANAGING_MUNICIPALITY,
    MUNICIPALITY,
    REGION,
    STATE_LETTERS,
    UNKNOWN,
)
from registry_lake.sources.tables import bounded_dimension


def geography_dimension(municipalities: DataFrame, states: DataFrame) -> DataFrame:
    """One row per municipality code with its name, state letters and the state's name and region.

    Both inputs are bounded lookup tables (a few thousand rows); joining them first leaves a single
    small dimension for the fact tables to join.
    """
    st = states.select(
        STATE_LETTERS, "NO_ESTADO", REGION, F.col("CO_UF").alias("_state_code")
    )
    return municipalities.select(MUNICIPALITY, "NO_MUNICIPIO", STATE_LETTERS).join(
        bounded_dimension(st), STATE_LETTERS, "left"
    )


def with_geography(df: DataFrame, geo: DataFrame, key: str = MANAGING_MUNICIPALITY,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ``state`` and ``region`` for the municipality code in ``key``; no match gives UNKNOWN.

    ``keep`` names extra dimension columns to carry along (``NO_MUNICIPIO``, ``matched``...).
    The municipality code is compared exactly, never trimmed or padded.
    """
    g = geo.select(
        F.col(MUNICIPALITY).alias("_geo_key"),
        F.col(STATE_LETTERS).alias("_geo_state"),
        F.col(REGION).alias("_geo_region"),
        F.lit(True).alias("_geo_matched"),
        *[F.col(c).alias(f"_geo_{c}") for c in keep if c != "matched"],
    )
    joined = df.join(bounded_dimension(g), F.col(key) == F.col("_geo_key"), "left")
    extra = {
        c: (F.coalesce(F.col("_geo_matched"), F.lit(False)) if c == "matched"
            else F.col(f"_geo_{c}"))
        for c in keep
    }
    return joined.withColumns(
        {
            "state": F.coalesce(F.col("_geo_state"), F.lit(UNKNOWN)),
            "region": F.coalesce(F.col("_geo_region"), F.lit(UNKNOWN)),
            **extra,
        }
    ).drop(*[c for c in joined.columns if c.startswith("_geo_")])
