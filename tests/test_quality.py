"""Quality, cleaning and conforming jobs against their SQL statements."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from registry_lake.functions.text import standardize_text


def test_standardize_laws(spark):
    rows = [("  São  João d'Oeste ",), ("SAO JOAO D'OESTE",), ("são\tjoão d'oeste",), (None,)]
    df = spark.createDataFrame(rows, "name string")
    std = df.select(standardize_text("name").alias("s"))
    again = std.select(standardize_text("s").alias("s"))
    values = [r.s for r in std.collect()]
    assert values[:3] == ["SAO JOAO D'OESTE"] * 3 and values[3] is None
    assert [r.s for r in again.collect()] == values
