"""Indicators of every municipality in every snapshot, the table behind a dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_lake.operators.geography import with_geography
from registry_lake.operators.snapshots import latest_per_key
from registry_lake.plans.citizens import digits
from registry_lake.plans.snapshot import Snapshot
from registry_lake.registry import MANAGING_MUNICIPALITY, MUNICIPALITY, PERIOD, SERVICE, UNIT
from registry_lake.sources.lake import fresh_dir, write_and_read


def municipality_indicators(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Write the gold table of municipality indicators, replacing the previous one, and return it.

    Every municipality has a row for every snapshot, also where nothing is registered: its
    establishments, the different services they offer, its beds and inhabitants, and how the first
    two changed since the snapshot before.
    """
    s = Snapshot(spark, tables_dir)
    t = s.tables
    place = [PERIOD, MUNICIPALITY]
    periods = t.tb_estabelecimento.select(F.sort_array(F.collect_set(PERIOD))).scalar()

    units = latest_per_key(t.tb_estabelecimento, [UNIT, PERIOD]).select(
        PERIOD, UNIT, F.col(MANAGING_MUNICIPALITY).alias(MUNICIPALITY))
    offered = t.rl_estab_serv_class.select(PERIOD, UNIT, SERVICE).join(units, [PERIOD, UNIT])
    beds = latest_per_key(t.rl_estab_complementar, [UNIT, "CO_LEITO", PERIOD]).select(
        PERIOD, F.substring(UNIT, 1, 6).alias(MUNICIPALITY), digits("QT_EXIST").alias("beds"))
    # Each snapshot takes the latest estimate up to its year.
    people = t.municipality_population.where("inhabitants IS NOT NULL").select(
        F.col("municipality_code").alias(MUNICIPALITY), "year", "inhabitants", F.explode(periods).alias(PERIOD),
    ).where(F.col("year") <= F.substring(PERIOD, 1, 4).cast("bigint"))

    towns = with_geography(t.tb_municipio.select(MUNICIPALITY), s.geography, key=MUNICIPALITY)
    count = lambda c, name: F.coalesce(c, F.lit(0)).cast("bigint").alias(name)
    found = (
        towns.withColumn(PERIOD, F.explode(periods))
        .join(units.groupBy(place).agg(F.count(F.lit(1)).alias("units")), place, "left")
        .join(offered.groupBy(place).agg(F.count_distinct(SERVICE).alias("services")), place, "left")
        .join(beds.groupBy(place).agg(F.sum("beds").alias("beds")), place, "left")
        .join(people.groupBy(place).agg(F.max_by("inhabitants", "year").alias("people")), place, "left")
        .select(*place, "state", "region", count("units", "n_establishments"), count("services", "n_services"),
                count("beds", "beds_existing"), count("people", "inhabitants"))
    )
    months = Window.partitionBy(MUNICIPALITY).orderBy(PERIOD)
    table = found.withColumns({
        "establishments_per_10000": F.try_divide(F.col("n_establishments") * F.lit(10_000.0), F.col("inhabitants")),
        "establishments_change": F.col("n_establishments") - F.lag("n_establishments").over(months),
        "services_change": F.col("n_services") - F.lag("n_services").over(months),
    })
    root = (lake_dir or fresh_dir(spark, "lake")).rstrip("/")
    return write_and_read(spark, table, f"{root}/gold/municipality_indicators")


MUNICIPALITY_INDICATORS_SQL = """
WITH p AS (SELECT DISTINCT period FROM tb_estabelecimento),
u AS (
  SELECT period, CO_UNIDADE, CO_MUNICIPIO_GESTOR AS town FROM tb_estabelecimento
  QUALIFY row_number() OVER (PARTITION BY CO_UNIDADE, period ORDER BY file_modified_at DESC) = 1),
n AS (SELECT period, town, count(*) AS n FROM u GROUP BY ALL),
v AS (SELECT u.period, town, count(DISTINCT CO_SERVICO) AS n FROM u JOIN rl_estab_serv_class s
      ON s.period = u.period AND s.CO_UNIDADE = u.CO_UNIDADE GROUP BY ALL),
b AS (
  SELECT period, substr(CO_UNIDADE, 1, 6) AS town,
         sum(CASE WHEN regexp_full_match(trim(QT_EXIST), '[0-9]+') THEN CAST(trim(QT_EXIST) AS BIGINT) END) AS n
  FROM (SELECT * FROM rl_estab_complementar QUALIFY row_number() OVER (
    PARTITION BY CO_UNIDADE, CO_LEITO, period ORDER BY file_modified_at DESC) = 1) GROUP BY ALL),
i AS (
  SELECT period, municipality_code AS town, max_by(inhabitants, year) AS n FROM municipality_population, p
  WHERE inhabitants IS NOT NULL AND year <= CAST(substr(period, 1, 4) AS BIGINT) GROUP BY ALL),
t AS (
  SELECT p.period, m.CO_MUNICIPIO, coalesce(m.CO_SIGLA_ESTADO, 'UNKNOWN') AS state, coalesce(e.NO_REGIAO, 'UNKNOWN') AS region,
         coalesce(n.n, 0) AS n_establishments, coalesce(v.n, 0) AS n_services,
         coalesce(b.n, 0)::BIGINT AS beds_existing, coalesce(i.n, 0) AS inhabitants
  FROM tb_municipio m CROSS JOIN p LEFT JOIN tb_estado e ON e.CO_SIGLA_ESTADO = m.CO_SIGLA_ESTADO
  LEFT JOIN n ON n.period = p.period AND n.town = m.CO_MUNICIPIO
  LEFT JOIN v ON v.period = p.period AND v.town = m.CO_MUNICIPIO
  LEFT JOIN b ON b.period = p.period AND b.town = m.CO_MUNICIPIO
  LEFT JOIN i ON i.period = p.period AND i.town = m.CO_MUNICIPIO)
SELECT *, CASE WHEN inhabitants > 0 THEN 10000.0::DOUBLE * n_establishments / inhabitants END AS establishments_per_10000,
       n_establishments - lag(n_establishments) OVER w AS establishments_change,
       n_services - lag(n_services) OVER w AS services_change
FROM t WINDOW w AS (PARTITION BY CO_MUNICIPIO ORDER BY period)
"""
