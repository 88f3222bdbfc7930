"""The snapshot every gold job starts from: current establishments, their offers and geography."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.operators import geography, snapshots
from registry_lake.registry import UNIT
from registry_lake.sources.tables import Tables


class Snapshot:
    """Lazily built inputs of one monthly snapshot.

    ``period`` defaults to the newest period of the establishment table; the same period selects
    the service, bed and care rows, so every table describes the same month.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, period: str | Column | None = None):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.period = (
            period if isinstance(period, Column)
            else snapshots.period_value(self.tables.tb_estabelecimento, period)
        )

    @cached_property
    def establishments(self) -> DataFrame:
        return snapshots.current_establishments(self.tables.tb_estabelecimento, self.period)

    @cached_property
    def geography(self) -> DataFrame:
        return geography.geography_dimension(self.tables.tb_municipio, self.tables.tb_estado)

    def located(self, keep: tuple[str, ...] = ()) -> DataFrame:
        """Current establishments with ``state`` and ``region`` of their managing municipality."""
        return geography.with_geography(self.establishments, self.geography, keep=keep)

    @cached_property
    def offers(self) -> DataFrame:
        return snapshots.offers(self.tables.rl_estab_serv_class, self.period)

    @cached_property
    def beds(self) -> DataFrame:
        return snapshots.of_period(self.tables.rl_estab_complementar, self.period)

    @cached_property
    def care(self) -> DataFrame:
        return snapshots.of_period(self.tables.rl_estab_atend_prest_conv, self.period)

    def by_unit_prefix(self, df: DataFrame) -> DataFrame:
        """``df`` with ``state`` taken from the municipality coded in the first six unit digits."""
        return geography.with_geography(
            df.withColumn("_unit_municipality", F.substring(UNIT, 1, 6)),
            self.geography, key="_unit_municipality",
        ).drop("_unit_municipality")

