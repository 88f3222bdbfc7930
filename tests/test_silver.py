"""Silver jobs, the CSV dialect and the column rules they rely on."""

from __future__ import annotations

import os
import sys

import pytest
from pyspark import cloudpickle
from conftest import assert_same_rows, rows_of
from registry_lake.functions.numbers import numeric_or_null
from registry_lake.plans import bronze


# The resolver runs in Spark's Python workers, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _calls(folder):
    lines = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as fh:
            lines += fh.read().splitlines()
    return lines


def test_numeric_check(spark):
    keep = ["-23.5", " -23.5 ", "1e2", "1e50", "NaN", "inf", "12d", "1.5f", "0x1p3"]
    drop = ["-23,5", "1_0", "", "n/a"]
    df = spark.createDataFrame([(v,) for v in keep + drop] + [(None,)], "v string")
    got = [r.out for r in df.select(numeric_or_null("v").alias("out")).collect()]
    assert got == keep + [None] * (len(drop) + 1)


CSV_TEXT = (
    '"CO_UNIDADE"; NOME ;"TO_CHAR(DT_ATUALIZACAO_ORIGEM,\'DD/MM/YYYY\')";OBS\r\n'
    '0012;"São;x";"a""b";\r\n'
    '0034;"";"line1\nline2";"ends\\"\r\n'
    '0056;;x;y\r\n'
)


def test_bronze_load_fails_on_wrong_width_and_keeps_previous(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_bytes(CSV_TEXT.encode("latin-1"))
    lake = str(tmp_path / "lake")
    counts = rows_of(bronze.load_bronze(spark, {"t": str(good)}, lake))
    assert counts == [("t", 3, 4)]
    bad = tmp_path / "bad.csv"
    bad.write_bytes(b"A;B;C\r\n1;2\r\n1;2;3;4\r\n")
    with pytest.raises(Exception):
        bronze.load_bronze(spark, {"t": str(bad)}, lake)
    assert bronze.bronze_table(lake, "t").read(spark).count() == 3


def test_quarantine_keeps_good_rows(spark, tmp_path):
    bad = tmp_path / "bad.csv"
    bad.write_bytes(b"A;B;C\r\n1;2\r\n5;6;7\r\n1;2;3;4\r\n")
    lake = str(tmp_path / "lake")
    q = bronze.load_with_quarantine(spark, "t", str(bad), lake)
    assert sorted((r.A, r.B, r.raw_line) for r in q.collect()) == [
        ("1", "2", "1;2"), ("1", "2", "1;2;3;4")]
    assert [tuple(r) for r in bronze.bronze_table(lake, "t").read(spark).collect()] == [
        ("5", "6", "7")]
