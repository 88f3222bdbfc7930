"""Analytic jobs: history, churn, sketches, co-occurrence, access distances and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_lake.functions.geo import checked_point
from registry_lake.functions.numbers import plain_decimal
from registry_lake.functions.text import standardize_text
from registry_lake.operators import graph, history, matching, sketches, spatial
from registry_lake.plans.snapshot import Snapshot
from registry_lake.registry import (
    MUNICIPALITY,
    PERIOD,
    SERVICE,
    TRACKED_ESTABLISHMENT_COLUMNS,
    UNIT,
)
from registry_lake.sources.lake import VersionedTable, fresh_dir, write_and_read
from registry_lake.sources.tables import Tables

# ---------------------------------------------------------------- history, merge and churn


def establishment_history(spark: SparkSession, tables_dir: str, lake_dir: str | None = None
                          ) -> DataFrame:
    """Versioned history: one row per run of consecutive snapshots with unchanged attributes.

    A history already stored in ``lake_dir`` is extended by the months after its last, which only
    closes or adds versions. Corrections to earlier months need a new history in another folder.
    """
    rows = history.latest_rows(Tables(spark, tables_dir).tb_estabelecimento.select(
        UNIT, PERIOD, "file_modified_at", *TRACKED_ESTABLISHMENT_COLUMNS))
    table = VersionedTable(f"{lake_dir or fresh_dir(spark, 'history')}/establishment_history")
    last = table.read(spark).select(F.max("valid_to")).first()[0] if table.exists() else None
    if last is None:
        table.replace(history.versions(rows, TRACKED_ESTABLISHMENT_COLUMNS))
        return table.read(spark)
    # One row per month.
    for period in sorted(r[0] for r in rows.where(F.col(PERIOD) > last).select(PERIOD).distinct().collect()):
        table.replace(history.extend_history(
            table.read(spark), rows.where(F.col(PERIOD) == period), period, TRACKED_ESTABLISHMENT_COLUMNS))
    return table.read(spark)


_TRACKED = ", ".join(TRACKED_ESTABLISHMENT_COLUMNS)
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in TRACKED_ESTABLISHMENT_COLUMNS)
ESTABLISHMENT_HISTORY_SQL = f"""
WITH r AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY CO_UNIDADE, period ORDER BY file_modified_at DESC) AS rn
    FROM tb_estabelecimento) WHERE rn = 1),
idx AS (SELECT period, row_number() OVER (ORDER BY period) AS no FROM (SELECT DISTINCT period FROM r)),
f AS (
  SELECT r.*, idx.no,
    CASE WHEN lag(idx.no) OVER w IS NULL OR lag(idx.no) OVER w <> idx.no - 1 OR {_CHANGED}
         THEN 1 ELSE 0 END AS starts
  FROM r JOIN idx USING (period)
  WINDOW w AS (PARTITION BY CO_UNIDADE ORDER BY idx.no)),
g AS (SELECT *, sum(starts) OVER (PARTITION BY CO_UNIDADE ORDER BY no ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT CO_UNIDADE, min(period) AS valid_from, max(period) AS valid_to,
       {", ".join(f"arg_min({c}, no) AS {c}" for c in TRACKED_ESTABLISHMENT_COLUMNS)},
       max(period) = (SELECT max(period) FROM r) AS is_current
FROM g GROUP BY CO_UNIDADE, run
"""


def service_offer_history(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """How long each establishment offered each service, as what type of unit and where it was then.

    One row for each stretch of months in which the offer stands and the establishment's version is
    the same; the last three columns are NULL while the establishment isn't registered.
    """
    known = establishment_history(spark, tables_dir, lake_dir)
    return history.runs_by_version(Tables(spark, tables_dir).rl_estab_serv_class, known, [UNIT, SERVICE],
                                   ["CO_TIPO_UNIDADE", "CO_MUNICIPIO_GESTOR"])


SERVICE_OFFER_HISTORY_SQL = f"""
WITH h AS ({ESTABLISHMENT_HISTORY_SQL}),
idx AS (SELECT period, row_number() OVER (ORDER BY period) AS no FROM (SELECT DISTINCT period FROM rl_estab_serv_class)),
o AS (
  SELECT d.*, idx.no, h.valid_from AS version_from, h.CO_TIPO_UNIDADE, h.CO_MUNICIPIO_GESTOR
  FROM (SELECT DISTINCT CO_UNIDADE, CO_SERVICO, period FROM rl_estab_serv_class) d JOIN idx USING (period)
  LEFT JOIN h ON h.CO_UNIDADE = d.CO_UNIDADE AND d.period BETWEEN h.valid_from AND h.valid_to),
g AS (
  SELECT *, no - row_number() OVER (PARTITION BY CO_UNIDADE, CO_SERVICO, version_from ORDER BY no) AS island FROM o)
SELECT CO_UNIDADE, CO_SERVICO, min(period) AS valid_from, max(period) AS valid_to, version_from,
       any_value(CO_TIPO_UNIDADE) AS CO_TIPO_UNIDADE, any_value(CO_MUNICIPIO_GESTOR) AS CO_MUNICIPIO_GESTOR
FROM g GROUP BY CO_UNIDADE, CO_SERVICO, version_from, island
"""


UPSERT_ATTRIBUTES = ("NO_RAZAO_SOCIAL", "CO_MUNICIPIO_GESTOR", "CO_TIPO_UNIDADE")


def merge_into_current(spark: SparkSession, est: DataFrame, table_dir: str, period: str) -> bool:
    """Merge one snapshot into the stored current-registry table; False if already merged.

    The merge writes a new version and records the period in the table's merge log only after
    that version committed, so a failed merge leaves the previous table readable and a re-merge
    of a recorded period changes nothing. Snapshots must arrive in ascending order.
    """
    table = VersionedTable(f"{table_dir}/current")
    merge_log = VersionedTable(f"{table_dir}/merged_periods")
    done = merge_log.read(spark) if merge_log.exists() else None
    if done is not None:
        last = done.select(F.max(PERIOD)).first()[0]
        if last is not None and period <= last:
            if done.where(F.col(PERIOD) == period).limit(1).count():
                return False
            raise ValueError(f"snapshot {period} arrives after {last} was merged")
    snap = history.latest_rows(est.where(F.col(PERIOD) == period))
    current = table.read(spark) if table.exists() else None
    table.replace(history.merge_snapshot(current, snap, period, UPSERT_ATTRIBUTES))
    log_rows = spark.createDataFrame([(period,)], f"{PERIOD} string")
    merge_log.replace(log_rows if done is None else done.unionByName(log_rows))
    return True


def establishment_current_upsert(spark: SparkSession, tables_dir: str,
                                 lake_dir: str | None = None) -> DataFrame:
    """Current registry after merging every snapshot in ascending order (one merge per month)."""
    est = Tables(spark, tables_dir).tb_estabelecimento
    base = lake_dir or fresh_dir(spark, "current-registry")
    # One row per month: the list of snapshots to merge is bounded by the calendar.
    periods = sorted(r[0] for r in est.select(PERIOD).distinct().collect())
    for p in periods:
        merge_into_current(spark, est, base, p)
    return VersionedTable(f"{base}/current").read(spark).select(
        UNIT, "first_period", "last_period", "active", *UPSERT_ATTRIBUTES
    )


ESTABLISHMENT_CURRENT_UPSERT_SQL = """
WITH r AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY CO_UNIDADE, period ORDER BY file_modified_at DESC) AS rn
    FROM tb_estabelecimento) WHERE rn = 1),
u AS (SELECT CO_UNIDADE, min(period) AS first_period, max(period) AS last_period FROM r GROUP BY 1)
SELECT u.CO_UNIDADE, u.first_period, u.last_period,
       u.last_period = (SELECT max(period) FROM r) AS active,
       r.NO_RAZAO_SOCIAL, r.CO_MUNICIPIO_GESTOR, r.CO_TIPO_UNIDADE
FROM u JOIN r ON r.CO_UNIDADE = u.CO_UNIDADE AND r.period = u.last_period
"""


def establishment_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Openings and closures of establishments per state between consecutive snapshots.

    A unit's state comes from the municipality coded in the first six digits of its code.
    """
    s = Snapshot(spark, tables_dir)
    changes = history.presence_changes(s.tables.tb_estabelecimento.select(UNIT, PERIOD))
    return s.by_unit_prefix(changes).groupBy(PERIOD, "state").agg(
        F.count_if("opened").alias("opened"), F.count_if("closed").alias("closed"),
    ).withColumn("net", F.col("opened") - F.col("closed"))


ESTABLISHMENT_CHURN_SQL = """
WITH pr AS (SELECT DISTINCT CO_UNIDADE, period FROM tb_estabelecimento),
idx AS (SELECT period, row_number() OVER (ORDER BY period) AS no FROM (SELECT DISTINCT period FROM pr)),
p AS (SELECT pr.CO_UNIDADE, idx.no FROM pr JOIN idx USING (period)),
b AS (
  SELECT coalesce(n.CO_UNIDADE, o.CO_UNIDADE) AS u, coalesce(n.no, o.no + 1) AS no,
         n.CO_UNIDADE IS NOT NULL AS now, o.CO_UNIDADE IS NOT NULL AS before
  FROM p n FULL OUTER JOIN p o ON o.CO_UNIDADE = n.CO_UNIDADE AND o.no + 1 = n.no)
SELECT idx.period, coalesce(m.CO_SIGLA_ESTADO, 'UNKNOWN') AS state,
       count(*) FILTER (WHERE now AND NOT before) AS opened,
       count(*) FILTER (WHERE before AND NOT now) AS closed,
       count(*) FILTER (WHERE now AND NOT before) - count(*) FILTER (WHERE before AND NOT now) AS net
FROM b JOIN idx ON idx.no = b.no
LEFT JOIN tb_municipio m ON m.CO_MUNICIPIO = substr(b.u, 1, 6)
WHERE b.no > 1
GROUP BY 1, 2
"""

# ---------------------------------------------------------------- sketches


def approx_distinct_establishments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct establishments that ever offered each service (HyperLogLog++)."""
    services = Tables(spark, tables_dir).rl_estab_serv_class
    return sketches.approx_distinct(services, SERVICE, UNIT, rsd=0.01).withColumnRenamed(
        SERVICE, "service_code"
    )


def approx_offer_quantiles(spark: SparkSession, tables_dir: str, period: str | None = None
                           ) -> DataFrame:
    """Approximate median, 90th and 99th percentile of services per establishment per state."""
    s = Snapshot(spark, tables_dir, period)
    k = s.offers.groupBy(UNIT).agg(F.count(F.lit(1)).alias("k"))
    per_unit = s.located().select(UNIT, "state").join(k, UNIT, "left").withColumn(
        "k", F.coalesce("k", F.lit(0)).cast("bigint")
    )
    q = sketches.approx_quantiles(per_unit, "state", "k")
    return q.select(
        "state", F.col("n").alias("n_establishments"),
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def approx_frequent_services(spark: SparkSession, tables_dir: str, support: float = 0.05
                             ) -> DataFrame:
    """Services holding a large share of all service rows, counted in one bounded-memory pass."""
    services = Tables(spark, tables_dir).rl_estab_serv_class
    return sketches.frequent_items(services, SERVICE, support - 0.005).withColumnRenamed(
        "item", "service_code"
    )

# ---------------------------------------------------------------- co-occurrence


def service_cooccurrence(spark: SparkSession, tables_dir: str, period: str | None = None
                         ) -> DataFrame:
    """Services offered together by the same establishment: counts, support, confidence, lift."""
    s = Snapshot(spark, tables_dir, period)
    offers = s.offers.join(s.establishments.select(UNIT), UNIT, "left_semi")
    counts = sketches.cooccurrence_counts(offers, UNIT, SERVICE).checkpoint()
    singles = counts.where(F.col("item_a") == F.col("item_b")).select(
        F.col("item_a").alias("code"), F.col("n").alias("n_code")
    )
    na = singles.select(F.col("code").alias("item_a"), F.col("n_code").alias("n_a"))
    nb = singles.select(F.col("code").alias("item_b"), F.col("n_code").alias("n_b"))
    n = offers.select(F.count_distinct(UNIT).cast("double")).scalar()
    return (
        counts.where(F.col("item_a") < F.col("item_b"))
        .join(na, "item_a").join(nb, "item_b")
        .select(
            F.col("item_a").alias("service_a"), F.col("item_b").alias("service_b"),
            F.col("n").alias("n_both"),
            (F.col("n") / n).alias("support"),
            (F.col("n") / F.col("n_a")).alias("confidence"),
            (F.col("n") * n / (F.col("n_a") * F.col("n_b"))).alias("lift"),
        )
    )


SERVICE_COOCCURRENCE_SQL = """
WITH p AS (SELECT max(period) AS p FROM tb_estabelecimento),
cur AS (SELECT DISTINCT CO_UNIDADE FROM tb_estabelecimento WHERE period = (SELECT p FROM p)),
o AS (SELECT DISTINCT CO_UNIDADE, CO_SERVICO FROM rl_estab_serv_class
      WHERE period = (SELECT p FROM p) AND CO_UNIDADE IN (SELECT CO_UNIDADE FROM cur)),
n AS (SELECT count(DISTINCT CO_UNIDADE) AS n FROM o),
s AS (SELECT CO_SERVICO, count(*) AS c FROM o GROUP BY 1),
pairs AS (
  SELECT a.CO_SERVICO AS service_a, b.CO_SERVICO AS service_b, count(*) AS n_both
  FROM o a JOIN o b ON a.CO_UNIDADE = b.CO_UNIDADE AND a.CO_SERVICO < b.CO_SERVICO GROUP BY 1, 2)
SELECT service_a, service_b, n_both, n_both / (SELECT n FROM n) AS support, n_both / sa.c AS confidence,
       n_both * (SELECT n FROM n) / (sa.c * sb.c) AS lift
FROM pairs JOIN s sa ON sa.CO_SERVICO = service_a JOIN s sb ON sb.CO_SERVICO = service_b
"""

# ---------------------------------------------------------------- access distances


def nearest_provider_distance(spark: SparkSession, tables_dir: str, period: str | None = None
                              ) -> DataFrame:
    """For each located municipality and service, the nearest provider and its distance."""
    s = Snapshot(spark, tables_dir, period)
    point = checked_point("NU_LATITUDE", "NU_LONGITUDE")
    providers = (
        s.establishments.select(UNIT, point.alias("pt")).where(F.col("pt").isNotNull())
        .join(s.offers, UNIT)
        .join(s.tables.tb_servico_especializado.select(SERVICE), SERVICE, "left_semi")
        .select(F.col(UNIT).alias("provider"), F.col(SERVICE).alias("service"),
                F.col("pt.lat").alias("p_lat"), F.col("pt.lon").alias("p_lon"))
    ).checkpoint()
    towns = matching.gazetteer_join(s.tables.tb_municipio, s.tables.gazetteer, "NO_MUNICIPIO",
                                    "CO_SIGLA_ESTADO", MUNICIPALITY).where(
        F.col("gazetteer_id").isNotNull())
    services = providers.select("service").distinct()
    points = towns.select(
        F.col(MUNICIPALITY).alias("point"), F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        F.explode(services.select(F.sort_array(F.collect_set("service"))).scalar())
        .alias("service"),
    )
    return spatial.nearest(points, providers).select(
        F.col("point").alias(MUNICIPALITY), F.col("service").alias("service_code"),
        F.col("provider").alias(UNIT), "distance_km",
    )


# ---------------------------------------------------------------- clusters


def duplicate_establishment_clusters(spark: SparkSession, tables_dir: str,
                                     period: str | None = None) -> DataFrame:
    """Groups of current establishments likely registered twice: same municipality and the same
    standardised name or the same address, linked transitively."""
    s = Snapshot(spark, tables_dir, period)
    est = s.establishments.where(F.col("CO_MUNICIPIO_GESTOR").isNotNull())
    name = standardize_text("NO_RAZAO_SOCIAL")
    street = standardize_text("NO_LOGRADOURO")
    number, cep = F.trim("NU_ENDERECO"), F.trim("CO_CEP")
    has_address = ((street != "") & (number != "") & (cep != "") & (number != "S/N")
                   & street.isNotNull() & number.isNotNull() & cep.isNotNull())
    memberships = est.select(
        UNIT,
        F.explode(F.array(
            F.when(name.isNotNull(), F.concat_ws("\u0001", F.lit("n"), "CO_MUNICIPIO_GESTOR", name)),
            F.when(has_address, F.concat_ws("\u0001", F.lit("a"), "CO_MUNICIPIO_GESTOR", street,
                                            number, cep)),
        )).alias("group"),
    ).where(F.col("group").isNotNull())
    components = graph.connected_components(memberships, node=UNIT)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").where(F.col("cluster_size") >= 2).select(
        UNIT, F.col("component").alias("cluster_id"), "cluster_size"
    )


def facility_hotspot_clusters(spark: SparkSession, tables_dir: str, period: str | None = None,
                              cell_degrees: float = 0.1, min_per_cell: int = 3) -> DataFrame:
    """Dense geographic groups of establishments: touching grid cells that each hold at least
    ``min_per_cell`` establishments, merged into clusters (grid-density clustering).

    One row per cluster: id (its smallest cell), cells, establishments, centre, bounding box and
    density (establishments per cell), ranked from the densest; ``concentration`` labels the top
    quarter ``high`` and the bottom quarter ``low``.
    """
    s = Snapshot(spark, tables_dir, period)
    lat, lon = plain_decimal("NU_LATITUDE"), plain_decimal("NU_LONGITUDE")
    pts = s.establishments.select(UNIT, lat.alias("lat"), lon.alias("lon")).where(
        F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0)
    )
    cells = spatial.grid_cells(pts, "lat", "lon", cell_degrees).groupBy("cx", "cy").agg(
        F.count(F.lit(1)).alias("n"), F.sum("lat").alias("sum_lat"), F.sum("lon").alias("sum_lon"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
    ).where(F.col("n") >= min_per_cell).checkpoint()
    comps = graph.connected_components(spatial.block_memberships(cells))
    clusters = cells.withColumn("node", F.concat_ws(":", "cx", "cy")).join(comps, "node").groupBy(
        F.col("component").alias("cluster_id")
    ).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.sum("n").alias("n_establishments"),
        (F.sum("sum_lat") / F.sum("n")).alias("center_lat"),
        (F.sum("sum_lon") / F.sum("n")).alias("center_lon"),
        F.min("min_lat").alias("min_lat"), F.max("max_lat").alias("max_lat"),
        F.min("min_lon").alias("min_lon"), F.max("max_lon").alias("max_lon"),
    ).withColumn("density", F.col("n_establishments") / F.col("n_cells"))
    order = Window.orderBy(F.col("n_establishments").desc(), F.col("cluster_id"))
    quartile = F.ntile(4).over(order)
    return clusters.withColumns({
        "rank": F.row_number().over(order),
        "concentration": F.when(quartile == 1, "high").when(quartile == 4, "low")
        .otherwise("medium"),
    })



def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"2 * 6371.0 * asin(sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
            f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))")


NEAREST_PROVIDER_DISTANCE_SQL = """
WITH p AS (SELECT max(period) AS p FROM tb_estabelecimento),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT e.*, row_number() OVER (PARTITION BY CO_UNIDADE ORDER BY file_modified_at DESC) AS rn
    FROM tb_estabelecimento e WHERE period = (SELECT p FROM p)) WHERE rn = 1),
pts AS (
  SELECT CO_UNIDADE,
    CASE WHEN regexp_full_match(trim(NU_LATITUDE, ' '), '-?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(NU_LATITUDE, ' ') AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(trim(NU_LONGITUDE, ' '), '-?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(NU_LONGITUDE, ' ') AS DOUBLE) END AS lon
  FROM cur),
prov AS (
  SELECT DISTINCT pts.CO_UNIDADE, o.CO_SERVICO, pts.lat, pts.lon
  FROM pts JOIN rl_estab_serv_class o ON o.CO_UNIDADE = pts.CO_UNIDADE AND o.period = (SELECT p FROM p)
  WHERE pts.lat BETWEEN -34 AND 6 AND pts.lon BETWEEN -74 AND -34
    AND o.CO_SERVICO IN (SELECT CO_SERVICO FROM tb_servico_especializado)),
towns AS (SELECT * FROM ({gazetteer}) WHERE gazetteer_id IS NOT NULL)
SELECT CO_MUNICIPIO, service_code, CO_UNIDADE, distance_km FROM (
  SELECT t.CO_MUNICIPIO, prov.CO_SERVICO AS service_code, prov.CO_UNIDADE,
         {dist} AS distance_km,
         row_number() OVER (PARTITION BY t.CO_MUNICIPIO, prov.CO_SERVICO
                            ORDER BY {dist}, prov.CO_UNIDADE) AS rn
  FROM towns t CROSS JOIN prov) WHERE rn = 1
"""


def _nearest_sql() -> str:
    from registry_lake.plans.conform import GAZETTEER_JOIN_SQL

    return NEAREST_PROVIDER_DISTANCE_SQL.replace("{gazetteer}", GAZETTEER_JOIN_SQL).replace(
        "{dist}", haversine_sql("t.latitude", "t.longitude", "prov.lat", "prov.lon"))


NEAREST_PROVIDER_DISTANCE_SQL = _nearest_sql()


def _duplicate_clusters_sql() -> str:
    from registry_lake.plans.conform import STANDARDIZE_SQL

    std = STANDARDIZE_SQL.format
    return f"""
WITH RECURSIVE p AS (SELECT max(period) AS p FROM tb_estabelecimento),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT e.*, row_number() OVER (PARTITION BY CO_UNIDADE ORDER BY file_modified_at DESC) AS rn
    FROM tb_estabelecimento e WHERE period = (SELECT p FROM p)) WHERE rn = 1),
f AS (
  SELECT CO_UNIDADE AS u, CO_MUNICIPIO_GESTOR AS mun, {std(c="NO_RAZAO_SOCIAL")} AS name,
         {std(c="NO_LOGRADOURO")} AS street, trim(NU_ENDERECO, ' ') AS num, trim(CO_CEP, ' ') AS cep
  FROM cur WHERE CO_MUNICIPIO_GESTOR IS NOT NULL),
m AS (
  SELECT u, 'n' || chr(1) || mun || chr(1) || name AS g FROM f WHERE name IS NOT NULL
  UNION ALL
  SELECT u, 'a' || chr(1) || mun || chr(1) || street || chr(1) || num || chr(1) || cep FROM f
  WHERE street <> '' AND num <> '' AND cep <> '' AND num <> 'S/N'),
links AS (SELECT DISTINCT a.u AS x, b.u AS y FROM m a JOIN m b USING (g)),
reach(x, y) AS (SELECT x, y FROM links UNION SELECT r.x, l.y FROM reach r JOIN links l ON l.x = r.y),
comp AS (SELECT x AS u, min(y) AS c FROM reach GROUP BY x),
sizes AS (SELECT c, count(*) AS n FROM comp GROUP BY c)
SELECT u AS CO_UNIDADE, c AS cluster_id, n AS cluster_size FROM comp JOIN sizes USING (c) WHERE n >= 2
"""


DUPLICATE_ESTABLISHMENT_CLUSTERS_SQL = _duplicate_clusters_sql()
