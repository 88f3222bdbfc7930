"""Data-quality checks: uniqueness, completeness, domains and row validation.

Each check is a single aggregation pass (or an anti join against a bounded lookup) that reports
failing counts instead of collecting failing rows anywhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.dates import parse_issue_date
from registry_lake.functions.geo import in_box
from registry_lake.functions.numbers import plain_decimal
from registry_lake.functions.text import blank, missing
from registry_lake.sources.tables import bounded_dimension


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values occurring in more than one row, with their row counts."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_not_null(table_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL counts (empty strings are not NULL) of ``columns`` in one pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "n_null").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("n_null").cast("bigint").alias("n_null"),
        (F.col("n_null") == 0).alias("passed"),
    )


def missing_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows, NULLs, blanks (empty or white space only) and the missing share."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_null{i}"),
                 F.count_if(blank(c)).alias(f"_blank{i}")]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_null{i}").alias("n_null"),
                 F.col(f"_blank{i}").alias("n_blank"))
        for i, c in enumerate(columns)
    ])).alias("r")
    return wide.select(F.col("_n").alias("n_rows"), rows).select(
        "r.column_name", "n_rows", "r.n_null", "r.n_blank",
        F.try_divide((F.col("r.n_null") + F.col("r.n_blank")).cast("double"),
                     F.col("n_rows").cast("double")).alias("missing_share"),
    )


def domain_violations(df: DataFrame, column: str, domain: DataFrame, domain_column: str,
                      table_name: str) -> DataFrame:
    """Non-NULL codes of ``column`` absent from the lookup, with how many rows carry each."""
    codes = bounded_dimension(domain.select(F.col(domain_column).alias("_code")).distinct())
    return (
        df.where(F.col(column).isNotNull())
        .join(codes, F.col(column) == F.col("_code"), "left_anti")
        .groupBy(F.col(column).alias("code"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                "code", "n_rows")
    )


def union_checks(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def bad_date(c: str) -> Column:
    """Non-empty text that is not a real date in one of the four registry shapes."""
    return F.col(c).isNotNull() & (F.col(c) != "") & parse_issue_date(c).isNull()


def bad_coordinates(lat_text: str, lon_text: str) -> Column:
    """Either axis missing or not a plain decimal, or the point outside the national box."""
    lat, lon = plain_decimal(lat_text), plain_decimal(lon_text)
    return (
        missing(lat_text) | missing(lon_text) | lat.isNull() | lon.isNull()
        | ~in_box(lat, lon)
    )


def row_reasons(checks: dict[str, Column]) -> Column:
    """Sorted array of the names of the checks that fail (NULL-safe: NULL counts as passing)."""
    return F.array_sort(F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
        lambda x: x.isNotNull(),
    ))


def flag_known(df: DataFrame, column: str, domain: DataFrame, domain_column: str,
               flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``column`` matches a value of the lookup."""
    codes = bounded_dimension(
        domain.select(F.col(domain_column).alias(f"_{flag}")).distinct()
    )
    return df.join(codes, F.col(column) == F.col(f"_{flag}"), "left").withColumn(
        flag, F.col(f"_{flag}").isNotNull()
    ).drop(f"_{flag}")
