"""Reading files out of monthly archives, and alerts about incomplete months; all files are made up."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pytest

from registry_lake.plans import bronze
from registry_lake.sources import archived_csv, archives

HEADER = 'CO_UNIDADE;" CO_SERVICO ";NOTE\r\n'


def zip_month(folder, period, content, **others):
    path = f"{folder}/BASE_REGISTRO_{period}.ZIP"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr(f"sub/rlEstabServClass{period}.csv", content.encode("latin-1"))
        for name, text in others.items():
            zf.writestr(f"{name}{period}.csv", text)
    return path, period


def test_members_are_read_in_place(spark, tmp_path):
    months = [zip_month(tmp_path, "202401", HEADER + '1;"";a\r\n2;;"x;y\r\nz ""q"" é"\r\n', rlEstabServClassif="no;table\r\n1\r\n"),
              zip_month(tmp_path, "202402", 'NOTE;CO_UNIDADE;CO_SERVICO\r\nn;1;100\r\nn;1;100\r\n'),
              zip_month(tmp_path, "202403", HEADER)]
    listed = spark.createDataFrame(months, "path string, period string")
    for _ in range(2):
        got = bronze.load_archive_history(spark, "rl_estab_serv_class", listed, str(tmp_path / "lake"))
    assert got.columns == ["CO_UNIDADE", "CO_SERVICO", "NOTE", "period"]
    assert sorted(map(tuple, got.collect()), key=repr) == [
        ("1", "", "a", "202401"), ("1", "100", "n", "202402"), ("1", "100", "n", "202402"),
        ("2", None, 'x;y\r\nz "q" é', "202401")]
    assert not list(tmp_path.rglob("*.csv"))
    assert archived_csv.read_archived_csv(spark, listed, "rlEstabServClass.csv").rdd.getNumPartitions() == 3


def test_a_month_is_not_sorted_to_be_written(spark, tmp_path, monkeypatch):
    option = "spark.sql.maxConcurrentOutputFileWriters"
    open_files, replace = [], bronze.VersionedTable.replace
    monkeypatch.setattr(bronze.VersionedTable, "replace", lambda table, df, by=None: (
        open_files.append(int(spark.conf.get(option))), replace(table, df, by)))
    months = spark.createDataFrame([zip_month(tmp_path, "202401", HEADER + "1;2;3\r\n")], "path string, period string")
    got = bronze.load_archive_history(spark, "rl_estab_serv_class", months, str(tmp_path / "lake"))
    assert [tuple(r) for r in got.collect()] == [("1", "2", "3", "202401")]
    # Without open files for the months' folders, Spark sorts all rows of a task by month.
    assert open_files[0] > 0 and int(spark.conf.get(option)) == 0


@pytest.mark.parametrize("content", [HEADER + "1;2\r\n", HEADER + "1;2;3;4\r\n", "CO_UNIDADE;OTHER;NOTE\r\n1;2;3\r\n"])
def test_a_malformed_member_fails_the_load(spark, tmp_path, content):
    months = [zip_month(tmp_path, "202401", HEADER + "1;2;3\r\n"), zip_month(tmp_path, "202402", content)]
    rows = archived_csv.read_archived_csv(spark, spark.createDataFrame(months, "path string, period string"), "rlEstabServClass.csv")
    with pytest.raises(Exception, match="columns"):
        rows.collect()


def test_a_file_that_no_archive_holds(spark, tmp_path):
    months = spark.createDataFrame([zip_month(tmp_path, "202401", HEADER)], "path string, period string")
    with pytest.raises(Exception, match="no archive holds tbEstado.csv"):
        archived_csv.read_archived_csv(spark, months, "tbEstado.csv").count()


def test_large_members_have_their_own_task():
    sizes = [5, 100, 1, 250, 99, 3, 100, 0]
    tasks = archives.share_members(sizes, 100)
    alone = [t for size, t in zip(sizes, tasks) if size >= 100]
    assert len(set(alone)) == 3 and not set(alone) & {t for size, t in zip(sizes, tasks) if 0 < size < 100}
    assert all(sum(s for s, t in zip(sizes, tasks) if t == task) <= 100 for task in set(tasks) - set(alone))
    assert archives.share_members([]) == []
