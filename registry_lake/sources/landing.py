"""The landing area: monthly archives, their unpacked members and the file manifest.

A listing is a DataFrame ``(path, size_bytes, modified_at)``: either a stored inventory of the
landing area or :func:`list_files` over real storage. Everything here is a DataFrame
transformation of the listing, so choosing an archive never opens a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_lake.functions.dates import month_candidates
from registry_lake.functions.files import base_name, logical_file_name, parent_dir

# An archive is named exactly BASE_REGISTRO_yyyyMM.ZIP.
ARCHIVE_NAME = r"^BASE_REGISTRO_([0-9]{6})\.ZIP$"
# Looser spelling seen on re-published or hand-copied archives: any case, yyyyMM or yyyy-MM.
ARCHIVE_PERIOD_LOOSE = r"(?i)BASE_REGISTRO_([0-9]{4})-?([0-9]{2})"


class NoSnapshotError(RuntimeError):
    """No archive was published in the window of months the refresh may use."""


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Listing of every file under ``root``: only metadata is read, never file contents."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(
            F.regexp_replace("path", "^file:", "").alias("path"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
    )


def archives(listing: DataFrame) -> DataFrame:
    """Listing rows that are monthly archives by their exact name, with ``period``."""
    name = base_name("path")
    return listing.where(name.rlike(ARCHIVE_NAME)).withColumn(
        "period", F.regexp_extract(name, ARCHIVE_NAME, 1)
    )


def latest_snapshot(listing: DataFrame, as_of: Column) -> DataFrame:
    """The archive with the greatest period among the month of ``as_of`` and the 11 before it.

    Later months and older months are ignored; the result has no row when the window is empty.
    """
    window = month_candidates(as_of, 12)
    return (
        archives(listing)
        .where(F.array_contains(window, F.col("period")))
        .orderBy(F.col("period").desc(), F.col("path").asc())
        .limit(1)
        .select("period", "path", "modified_at")
    )


def missing_months(listing: DataFrame) -> DataFrame:
    """Calendar months between the first and last archive with no archive of their own."""
    periods = archives(listing).select("period").distinct()
    bounds = periods.agg(
        F.to_date(F.min("period"), "yyyyMM").alias("lo"),
        F.to_date(F.max("period"), "yyyyMM").alias("hi"),
    ).where(F.col("lo").isNotNull())
    months = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m")
    ).select(F.date_format("m", "yyyyMM").alias("period"))
    return months.join(periods, "period", "left_anti")


def late_archives(listing: DataFrame, archives_prefix: str) -> DataFrame:
    """Archive entries that landed after an archive of a later month had already landed.

    Entries are listing rows under the archives folder whose name carries a period after ``BASE_REGISTRO_``, in any case,
    as ``yyyyMM`` or ``yyyy-MM``.
    """
    name = base_name("path")
    entries = (
        listing.where(F.col("path").startswith(archives_prefix) & name.rlike(ARCHIVE_PERIOD_LOOSE))
        .withColumn("period", F.concat(
            F.regexp_extract(name, ARCHIVE_PERIOD_LOOSE, 1),
            F.regexp_extract(name, ARCHIVE_PERIOD_LOOSE, 2),
        ))
    )
    first_landing = entries.groupBy("period").agg(F.min("modified_at").alias("first_at"))
    later = Window.orderBy(F.col("period").desc()).rowsBetween(Window.unboundedPreceding, -1)
    cutoff = first_landing.withColumn("later_first_at", F.min("first_at").over(later)).select(
        "period", "later_first_at"
    )
    return (
        entries.join(cutoff, "period")
        .where(F.col("modified_at") > F.col("later_first_at"))
        .select("path", "period", "modified_at")
    )


def route_files(listing: DataFrame, folder: Column, manifest: dict[str, str]) -> DataFrame:
    """Map the manifest's logical file names to the members directly inside ``folder``.

    A member's logical name drops the period stamp (:func:`logical_file_name`); matching is
    exact and case-sensitive, and nothing is renamed on disk. One row per manifest entry, with
    ``path`` NULL and ``found`` false when the file is missing.
    """
    members = listing.where(parent_dir("path") == folder).select(
        logical_file_name(base_name("path")).alias("logical_name"), "path"
    )
    wanted = listing.sparkSession.createDataFrame(
        list(manifest.items()), "table_name string, logical_name string"
    )
    # Several members could share a logical name; the first path by name is taken.
    first = members.groupBy("logical_name").agg(F.min("path").alias("path"))
    return wanted.join(first, "logical_name", "left").select(
        "table_name", "logical_name", "path", F.col("path").isNotNull().alias("found")
    )


def landing_root(archive_path: Column) -> Column:
    """Folder that holds an archive's extraction folders: the parent of the archives folder."""
    return F.regexp_extract(archive_path, r"^(.*/)[^/]+/[^/]*$", 1)
