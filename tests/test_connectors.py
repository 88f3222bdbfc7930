"""JDBC connector, table appends and SQL models."""

from __future__ import annotations

import uuid

import pytest
from conftest import assert_same_rows

from registry_lake.plans import models

DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


@pytest.fixture()
def derby():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"


def test_table_append(spark, sf001, tmp_path):
    got = models.table_append(spark, sf001, target=str(tmp_path / "t"))
    assert got.columns == ["CO_UF", "CO_SIGLA_ESTADO", "NO_ESTADO", "NO_REGIAO"]
    assert_same_rows(got, sf001, models.TABLE_APPEND_SQL)


def test_model_materialize(spark, sf001, tmp_path):
    got = models.model_materialize(spark, sf001, location=str(tmp_path / "m"))
    assert_same_rows(got, sf001, models.MODEL_MATERIALIZE_SQL)
    with pytest.raises(ValueError):
        models.materialize(spark, "x", got, kind="index")


def test_cte_model_chain(spark, sf001):
    assert_same_rows(models.cte_model_chain(spark, sf001), sf001, models.CTE_MODEL_CHAIN_SQL)
