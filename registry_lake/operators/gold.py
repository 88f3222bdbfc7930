"""Gold tables: how establishments and services are distributed across the territory.

Inputs are prepared by :mod:`registry_lake.plans.gold`: ``est`` is one row per current
establishment with ``state`` and ``region`` attached, ``offers`` the distinct (unit, service)
pairs of the same snapshot. Because ``est`` is unique per unit and ``offers`` unique per pair,
"distinct establishments" reduces to ``count(*)`` after the join -- no ``count(DISTINCT)``.

Totals and shares are taken over already-aggregated rows (one per state, region or type), whose
number is bounded by the dimension tables, never by the facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.functions.dates import date_shape
from registry_lake.functions.geo import in_box
from registry_lake.functions.numbers import count_value, plain_decimal
from registry_lake.functions.text import missing
from registry_lake.operators.snapshots import latest_per_key
from registry_lake.registry import LANDED_AT, SERVICE, STATE_LETTERS, UNIT, UNIT_TYPE, UNKNOWN
from registry_lake.sources.tables import bounded_dimension


def _share(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def _codes_array(codes: DataFrame, column: str, alias: str) -> Column:
    """Sorted distinct values of a lookup column, as one array (scalar subquery).

    Used to list every (area, code) pair where a report must show pairs with no rows. It grows with
    the lookup, never with the fact tables.
    """
    return codes.select(F.sort_array(F.collect_set(column)).alias(alias)).scalar()


def service_distribution(est: DataFrame, offers: DataFrame) -> DataFrame:
    """Establishments offering each service in each macro-region."""
    return (
        est.select(UNIT, "region")
        .join(offers, UNIT)
        .groupBy("region", F.col(SERVICE).alias("service_code"))
        .agg(F.count(F.lit(1)).alias("n_establishments"))
    )


def geo_rollup(est: DataFrame) -> DataFrame:
    """Establishments per municipality, state and region, with subtotals and a grand total.

    ``est`` needs ``region``, ``state`` and ``municipality``; level counts the rolled-up columns.
    Only the municipalities' counts are rolled up, not every establishment.
    """
    places = ["region", "state", "municipality"]
    return (
        est.groupBy(*places).agg(F.count(F.lit(1)).alias("n")).rollup(*places)
        .agg(F.sum("n").alias("n_establishments"), F.grouping_id().alias("_gid"))
        .select(
            F.bit_count("_gid").cast("int").alias("level"),
            "region", "state", "municipality", "n_establishments",
        )
    )


def summary_stats(counts: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of an integer ``value_col``.

    Mean and deviation come from exact integer sums (``n``, ``sum x``, ``sum x^2``), so the
    result does not depend on the order in which tasks add their partial sums.
    """
    x = F.col(value_col).cast("bigint")
    n, sx, sxx = F.count(F.lit(1)), F.sum(x), F.sum(x * x)
    return counts.groupBy(group_col).agg(
        n.alias("n_municipalities"),
        (sx.cast("double") / n).alias("mean"),
        F.when(n > 1, F.sqrt((n * sxx - sx * sx).cast("double") / (n * (n - 1)).cast("double")))
        .alias("stddev"),
        F.min(x).cast("double").alias("min"),
        F.percentile(x.cast("double"), 0.25).alias("p25"),
        F.percentile(x.cast("double"), 0.5).alias("median"),
        F.percentile(x.cast("double"), 0.75).alias("p75"),
        F.max(x).cast("double").alias("max"),
    )


def type_distribution(est: DataFrame, unit_types: DataFrame) -> DataFrame:
    """Count and share of establishments per unit type, with its description."""
    counts = est.groupBy(UNIT_TYPE).agg(F.count(F.lit(1)).alias("n_establishments"))
    total = counts.select(F.sum("n_establishments")).scalar()
    types = bounded_dimension(unit_types.select(UNIT_TYPE, "DS_TIPO_UNIDADE"))
    return counts.join(types, UNIT_TYPE, "left").select(
        UNIT_TYPE, "DS_TIPO_UNIDADE", "n_establishments",
        _share(F.col("n_establishments"), total).alias("share"),
    )


def services_per_type(est: DataFrame, offers: DataFrame) -> DataFrame:
    """Total, mean and max offers per establishment by unit type; units without offers count 0."""
    per_unit = offers.groupBy(UNIT).agg(F.count(F.lit(1)).alias("k"))
    return (
        est.select(UNIT, UNIT_TYPE)
        .join(per_unit, UNIT, "left")
        .withColumn("k", F.coalesce("k", F.lit(0)).cast("bigint"))
        .groupBy(UNIT_TYPE)
        .agg(
            F.count(F.lit(1)).alias("n_establishments"),
            F.sum("k").alias("total_offers"),
            F.max("k").alias("max_offers"),
        )
        .select(
            UNIT_TYPE, "n_establishments", "total_offers",
            _share(F.col("total_offers"), F.col("n_establishments")).alias("mean_offers"),
            "max_offers",
        )
    )


def geo_grid_density(est: DataFrame, cell_degrees: float = 0.5,
                     lat_col: str = "NU_LATITUDE", lon_col: str = "NU_LONGITUDE") -> DataFrame:
    """Establishments per latitude/longitude cell; points with an unusable axis are left out."""
    lat, lon = plain_decimal(lat_col), plain_decimal(lon_col)
    d = F.lit(float(cell_degrees))
    return (
        est.select(lat.alias("lat"), lon.alias("lon"))
        .where(F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0))
        .groupBy(
            F.floor(F.col("lat") / d).cast("bigint").alias("cell_lat"),
            F.floor(F.col("lon") / d).cast("bigint").alias("cell_lon"),
        )
        .agg(F.count(F.lit(1)).alias("n_establishments"))
    )


def region_concentration(est: DataFrame, level: str = "state") -> DataFrame:
    """Share and dense rank of each area, labelled by quartile of the ranking (high/medium/low)."""
    counts = est.groupBy(level).agg(F.count(F.lit(1)).alias("n_establishments"))
    total = counts.select(F.sum("n_establishments")).scalar()
    by_size = Window.orderBy(F.col("n_establishments").desc(), F.col(level).asc())
    quartile = F.ntile(4).over(by_size)
    return counts.select(
        level,
        "n_establishments",
        _share(F.col("n_establishments"), total).alias("share"),
        F.dense_rank().over(Window.orderBy(F.col("n_establishments").desc())).alias("rank"),
        F.when(quartile == 1, "high").when(quartile == 4, "low").otherwise("medium").alias("label"),
    )


def service_category_mix(est: DataFrame, offers: DataFrame, services: DataFrame) -> DataFrame:
    """Offers per service category in each region and the category's share of the region."""
    cats = bounded_dimension(services.select(SERVICE, "DS_CATEGORIA"))
    counts = (
        offers.join(est.select(UNIT, "region"), UNIT)
        .join(cats, SERVICE, "left")
        .groupBy("region", F.coalesce("DS_CATEGORIA", F.lit(UNKNOWN)).alias("category"))
        .agg(F.count(F.lit(1)).alias("n_offers"))
    )
    region_total = F.sum("n_offers").over(Window.partitionBy("region"))
    return counts.withColumn("share_in_region", _share(F.col("n_offers"), region_total))


def providers_per_state_service(est: DataFrame, offers: DataFrame) -> DataFrame:
    """Current establishments per (state, service) offering it."""
    return (
        offers.join(est.select(UNIT, "state"), UNIT)
        .groupBy("state", F.col(SERVICE).alias("service_code"))
        .agg(F.count(F.lit(1)).alias("n_providers"))
    )


def coverage_gaps(est: DataFrame, offers: DataFrame, services: DataFrame, states: DataFrame,
                  minimum: int = 1) -> DataFrame:
    """(state, service) pairs of the two lookups with fewer than ``minimum`` providers, zeros included."""
    pairs = states.select(F.col(STATE_LETTERS).alias("state")).distinct().select(
        "state", F.explode(_codes_array(services, SERVICE, "codes")).alias("service_code")
    )
    providers = providers_per_state_service(est, offers)
    return (
        pairs.join(providers, ["state", "service_code"], "left")
        .withColumn("n_providers", F.coalesce("n_providers", F.lit(0)).cast("bigint"))
        .where(F.col("n_providers") < minimum)
    )


def expansion_candidates(est: DataFrame, offers: DataFrame, services: DataFrame,
                         states: DataFrame, k: int = 3) -> DataFrame:
    """Per service, the ``k`` states (of the lookup, with establishments) where the fewest offer it."""
    per_state = (
        est.join(
            states.select(F.col(STATE_LETTERS).alias("state")).distinct(), "state", "left_semi"
        )
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("n_state"))
    )
    pairs = per_state.select(
        "state", "n_state", F.explode(_codes_array(services, SERVICE, "codes")).alias("service_code")
    )
    providers = providers_per_state_service(est, offers)
    w = Window.partitionBy("service_code").orderBy(F.col("share").asc(), F.col("state").asc())
    return (
        pairs.join(providers, ["state", "service_code"], "left")
        .withColumn("share", _share(F.coalesce("n_providers", F.lit(0)), F.col("n_state")))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("service_code", "rank", "state", "share")
    )


def latest_beds(beds: DataFrame) -> DataFrame:
    """Bed rows of one snapshot, one per (unit, bed code), with counts read as integers."""
    return latest_per_key(beds, [UNIT, "CO_LEITO"], LANDED_AT).select(
        UNIT, "CO_LEITO", "CO_TIPO_LEITO",
        count_value("QT_EXIST").alias("exist"),
        count_value("QT_SUS").alias("sus"),
    )


def installed_capacity(beds: DataFrame, est: DataFrame) -> DataFrame:
    """Existing and public-system beds per region and bed group (``beds`` from :func:`latest_beds`)."""
    return (
        beds.join(est.select(UNIT, "region"), UNIT, "left")
        .withColumn("region", F.coalesce("region", F.lit(UNKNOWN)))
        .groupBy("region", "CO_TIPO_LEITO")
        .agg(
            F.count_distinct(UNIT).alias("n_establishments"),
            F.coalesce(F.sum("exist"), F.lit(0)).cast("bigint").alias("beds_existing"),
            F.coalesce(F.sum("sus"), F.lit(0)).cast("bigint").alias("beds_public"),
        )
    )


def public_bed_share(beds: DataFrame) -> DataFrame:
    """Existing and public beds per state, the public share and rows with more public than existing.

    ``beds`` comes from :func:`latest_beds` with a ``state`` column.
    """
    both = F.col("exist").isNotNull() & F.col("sus").isNotNull()
    return beds.groupBy("state").agg(
        F.coalesce(F.sum("exist"), F.lit(0)).cast("bigint").alias("beds_existing"),
        F.coalesce(F.sum(F.when(both, F.least("sus", "exist"))), F.lit(0))
        .cast("bigint").alias("beds_public"),
        F.count_if(both & (F.col("sus") > F.col("exist"))).alias("n_inconsistent"),
    ).select(
        "state", "beds_existing", "beds_public",
        F.when(F.col("beds_existing") > 0,
               _share(F.col("beds_public"), F.col("beds_existing"))).alias("public_share"),
        "n_inconsistent",
    )


def establishment_directory(est: DataFrame, offers: DataFrame, states: Sequence[str] | DataFrame
                            ) -> DataFrame:
    """Establishments in the chosen states with their municipality and sorted offered services."""
    if isinstance(states, DataFrame):
        chosen = est.join(states.select(F.col(STATE_LETTERS).alias("state")), "state", "left_semi")
    else:
        chosen = est.where(F.col("state").isin(list(states)))
    services = (
        offers.join(chosen.select(UNIT), UNIT, "left_semi")
        .groupBy(UNIT)
        .agg(F.array_join(F.sort_array(F.collect_set(SERVICE)), ",").alias("services"))
    )
    return chosen.join(services, UNIT, "left").select(
        UNIT, "NO_FANTASIA", "NO_MUNICIPIO", "state",
        F.coalesce("services", F.lit("")).alias("services"),
    )


def agreement_mix(est: DataFrame, care: DataFrame, public_code: str = "01") -> DataFrame:
    """Establishments per (region, agreement, care type), with the region's public-system share.

    ``care`` holds the snapshot's (unit, care type, agreement) rows.
    """
    pairs = care.select(UNIT, "CO_CONVENIO", "CO_ATENDIMENTO_PRESTADO").join(
        est.select(UNIT, "region"), UNIT
    )
    mix = pairs.groupBy("region", "CO_CONVENIO", "CO_ATENDIMENTO_PRESTADO").agg(
        F.count_distinct(UNIT).alias("n_establishments")
    )
    public_units = care.where(F.col("CO_CONVENIO") == public_code).select(UNIT).distinct()
    flagged = est.select(UNIT, "region").join(
        public_units.withColumn("_public", F.lit(1)), UNIT, "left"
    )
    per_region = flagged.groupBy("region").agg(
        _share(F.count("_public"), F.count(F.lit(1))).alias("public_share")
    )
    return mix.join(per_region, "region", "left")


def coordinate_status(lat_text: str = "NU_LATITUDE", lon_text: str = "NU_LONGITUDE") -> Column:
    """Condition of a unit's own point: missing, unparsable, out_of_range or valid."""
    lat, lon = plain_decimal(lat_text), plain_decimal(lon_text)
    return (
        F.when(missing(lat_text) | missing(lon_text), "missing")
        .when(lat.isNull() | lon.isNull(), "unparsable")
        .when(~in_box(lat, lon), "out_of_range")
        .otherwise("valid")
    )


def coordinate_validity_audit(est: DataFrame) -> DataFrame:
    """Establishments per (state, coordinate status)."""
    return est.groupBy("state", coordinate_status().alias("status")).agg(
        F.count(F.lit(1)).alias("n_establishments")
    )


def date_format_profile(est: DataFrame, column: str = "DT_EXPEDICAO") -> DataFrame:
    """How a date column is written: establishments and share per shape."""
    counts = est.groupBy(date_shape(column).alias("format")).agg(
        F.count(F.lit(1)).alias("n_establishments")
    )
    total = counts.select(F.sum("n_establishments")).scalar()
    return counts.withColumn("share", _share(F.col("n_establishments"), total))


def establishment_profile(est: DataFrame, offers: DataFrame, beds: DataFrame, care: DataFrame,
                          unit_types: DataFrame) -> DataFrame:
    """One wide row per current establishment: type, state, services, beds and care agreements.

    The three per-unit aggregates are each hash-partitioned on the unit code, so joining them
    to the establishments reuses that partitioning.
    """
    services = offers.groupBy(UNIT).agg(F.sort_array(F.collect_list(SERVICE)).alias("services"))
    bed_total = beds.groupBy(UNIT).agg(F.sum("exist").alias("beds_existing"))
    agreements = care.groupBy(UNIT).agg(
        F.sort_array(F.collect_set(F.concat_ws(":", "CO_ATENDIMENTO_PRESTADO", "CO_CONVENIO")))
        .alias("agreements")
    )
    types = bounded_dimension(unit_types.select(UNIT_TYPE, "DS_TIPO_UNIDADE"))
    empty = F.array().cast("array<string>")
    return (
        est.select(UNIT, "NO_RAZAO_SOCIAL", UNIT_TYPE, "state")
        .join(types, UNIT_TYPE, "left")
        .join(services, UNIT, "left")
        .join(bed_total, UNIT, "left")
        .join(agreements, UNIT, "left")
        .select(
            UNIT, "NO_RAZAO_SOCIAL", "DS_TIPO_UNIDADE", "state",
            F.coalesce("services", empty).alias("services"),
            F.coalesce("beds_existing", F.lit(0)).cast("bigint").alias("beds_existing"),
            F.coalesce("agreements", empty).alias("agreements"),
        )
    )
