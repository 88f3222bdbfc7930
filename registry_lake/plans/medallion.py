"""The monthly refresh, archive to silver, as one Spark application.

Steps, each starting only after the previous one succeeded:

1. list the landing area and choose the newest archive of the 12 months ending at ``as_of``
   (a clear error when there is none);
2. unpack it on the executors into a new extraction folder;
3. route the eight needed files to their bronze tables (a clear error when one is missing);
4. load bronze: all-string tables, each replaced only after its load succeeded;
5. geocode municipalities into the silver municipality table (cached lookups, overwritten);
6. promote the tables that need no cleaning to silver;
7. enrich establishments into the silver establishment table.

Every table is written as a new version, so a rerun produces the same silver tables and a failed
run leaves the previous month readable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.operators import geocode as geo
from registry_lake.plans import bronze
from registry_lake.plans.landing import choose_snapshot
from registry_lake.plans.silver import enrich_establishments, geocode_municipalities
from registry_lake.registry import FILE_MANIFEST, PROMOTED_TABLES
from registry_lake.sources import archives, landing
from registry_lake.sources.lake import write_and_read


class MissingFileError(RuntimeError):
    """A file the lake needs is not in the chosen archive."""


def unpack_snapshot(spark: SparkSession, listing: DataFrame, as_of: Column, extract_root: str
                    ) -> tuple[dict, DataFrame]:
    """Choose the archive for ``as_of`` and unpack it; returns (archive row, manifest)."""
    chosen = choose_snapshot(landing.latest_snapshot(listing, as_of))
    archive = spark.createDataFrame([(chosen["path"], chosen["period"])],
                                    "path string, period string")
    return chosen, archives.extract_archives(spark, archive, extract_root)


def route_extracted(spark: SparkSession, manifest: DataFrame, period: str) -> dict[str, str]:
    """Bronze table -> extracted file, for the eight needed files; raises when one is missing."""
    listing = manifest.where(F.col("period") == period).select(
        "path", "size_bytes", F.lit(None).cast("timestamp").alias("modified_at"))
    folder = manifest.where(F.col("period") == period).select(
        F.regexp_extract("path", r"^(.*/)[^/]*$", 1).alias("f")).agg(F.min("f")).scalar()
    # Eight rows: the manifest of needed files.
    routed = landing.route_files(listing, folder, FILE_MANIFEST).collect()
    missing = [r["logical_name"] for r in routed if not r["found"]]
    if missing:
        raise MissingFileError(f"archive of {period} lacks {', '.join(sorted(missing))}")
    return {r["table_name"]: r["path"] for r in routed}


def refresh(spark: SparkSession, landing_root: str, lake_dir: str,
            as_of: str | dt.date, resolver: geo.Resolver) -> DataFrame:
    """Run the whole monthly refresh; returns (table_name, row_count) per silver table written."""
    as_of_col = F.to_date(F.lit(str(as_of)))
    listing = landing.list_files(spark, landing_root)
    chosen, manifest = unpack_snapshot(spark, listing, as_of_col, f"{lake_dir}/landing")
    routed = route_extracted(spark, manifest, chosen["period"])

    bronze.load_bronze(spark, routed, lake_dir)
    read_bronze = {name: bronze.bronze_table(lake_dir, name).read(spark) for name in FILE_MANIFEST}

    municipalities = geocode_municipalities(spark, read_bronze["tb_municipio"], lake_dir, resolver)
    promoted = bronze.promote(spark, {t: read_bronze[t] for t in PROMOTED_TABLES}, lake_dir)
    establishments = write_and_read(
        spark, enrich_establishments(read_bronze["tb_estabelecimento"], municipalities),
        bronze.silver_table(lake_dir, "tb_estabelecimento").path,
    )
    counts = spark.createDataFrame(
        [("tb_municipio", municipalities.count()),
         ("tb_estabelecimento", establishments.count())],
        "table_name string, row_count bigint",
    )
    return promoted.unionByName(counts)
