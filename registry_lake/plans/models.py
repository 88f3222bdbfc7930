"""Table sinks and SQL models: appending to tables and materialising named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.sources.lake import fresh_dir
from registry_lake.sources.tables import Tables


def append_rows(df: DataFrame, target: str) -> None:
    """Append ``df`` to the Parquet table at ``target``, creating it on first use.

    Only ``df``'s own columns are written: no index or row-number column is added.
    """
    df.write.mode("append").parquet(target)


def table_append(spark: SparkSession, tables_dir: str, target: str | None = None,
                 times: int = 2) -> DataFrame:
    """Append the state table ``times`` times to a new target table and read the target back."""
    states = Tables(spark, tables_dir).tb_estado
    path = target or f"{fresh_dir(spark, 'append')}/tb_estado"
    for _ in range(times):
        append_rows(states, path)
    return spark.read.parquet(path)


TABLE_APPEND_SQL = "SELECT * FROM tb_estado UNION ALL SELECT * FROM tb_estado"


def materialize(spark: SparkSession, name: str, model: DataFrame, kind: str = "view",
                location: str | None = None) -> DataFrame:
    """Store a model under ``name`` as a temporary view (the default) or a stored table.

    A table is written as Parquet at ``location`` (default: a new folder in the checkpoint
    area) and registered in the session catalog, so ``spark.table(name)`` reads the stored rows.
    """
    if kind == "view":
        model.createOrReplaceTempView(name)
    elif kind == "table":
        path = location or f"{fresh_dir(spark, 'models')}/{name}"
        model.write.mode("overwrite").option("path", path).saveAsTable(name)
    else:
        raise ValueError(f"unknown materialisation {kind!r}; use 'view' or 'table'")
    return spark.table(name)


# The model: macro-regions with their number of states.
STATES_PER_REGION_SQL = "SELECT NO_REGIAO, count(*) AS n_states FROM {tb_estado} GROUP BY NO_REGIAO"


def model_materialize(spark: SparkSession, tables_dir: str, location: str | None = None
                      ) -> DataFrame:
    """Materialise the states-per-region model as a view and as a table; return the table."""
    states = Tables(spark, tables_dir).tb_estado
    model = spark.sql(STATES_PER_REGION_SQL, tb_estado=states)
    suffix = fresh_dir(spark, "m").rsplit("-", 1)[-1]
    view = materialize(spark, f"states_per_region_view_{suffix}", model)
    table = materialize(spark, f"states_per_region_{suffix}", model, "table", location)
    if view.exceptAll(table).limit(1).count() or table.exceptAll(view).limit(1).count():
        raise AssertionError("view and table materialisations differ")
    return table.select("NO_REGIAO", F.col("n_states").cast("bigint"))


MODEL_MATERIALIZE_SQL = "SELECT NO_REGIAO, count(*) AS n_states FROM tb_estado GROUP BY NO_REGIAO"


# A model built on a CTE, and a second model reading the first, as chained SQL models do.
STATES_BY_REGION_MODEL_SQL = """
WITH source_data AS (SELECT CO_UF, NO_REGIAO FROM {tb_estado})
SELECT NO_REGIAO, count(*) AS n_states FROM source_data GROUP BY NO_REGIAO
"""
LARGE_REGIONS_MODEL_SQL = "SELECT * FROM {states_by_region} WHERE n_states >= {minimum}"


def cte_model_chain(spark: SparkSession, tables_dir: str, minimum: int = 5) -> DataFrame:
    """Macro-regions with at least ``minimum`` states: a model reading another model."""
    states = Tables(spark, tables_dir).tb_estado
    first = spark.sql(STATES_BY_REGION_MODEL_SQL, tb_estado=states)
    return spark.sql(LARGE_REGIONS_MODEL_SQL, states_by_region=first, minimum=minimum).select(
        "NO_REGIAO", F.col("n_states").cast("bigint"))


CTE_MODEL_CHAIN_SQL = """
WITH first_model AS (SELECT NO_REGIAO, count(*) AS n_states FROM tb_estado GROUP BY NO_REGIAO)
SELECT * FROM first_model WHERE n_states >= 5
"""
