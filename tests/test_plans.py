"""Physical-plan properties the jobs rely on to scale."""

from __future__ import annotations

import contextlib
import io

from registry_lake.plans import analytics, gold


def formatted(df) -> str:
    """The ``explain("formatted")`` text of ``df``."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_flagship_prunes_columns_pushes_the_period_and_cuts_repeats_early(spark, sf001):
    text = formatted(gold.service_distribution(spark, sf001))
    scan = text[text.index("Scan parquet"):]
    assert "EqualTo(period" in scan
    est_schema = [line for line in text.splitlines()
                  if line.startswith("ReadSchema") and "file_modified_at" in line][0]
    assert "NO_RAZAO_SOCIAL" not in est_schema and "CO_MUNICIPIO_GESTOR" in est_schema
    assert "WindowGroupLimit" in text
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text


def test_nearest_provider_has_no_cartesian_product(spark, sf0001):
    text = formatted(analytics.nearest_provider_distance(spark, sf0001))
    assert "CartesianProduct" not in text


def test_gold_jobs_use_no_python(spark, sf001):
    for job in (gold.geo_rollup, gold.coverage_gaps, gold.establishment_profile,
                gold.snapshot_change, analytics.establishment_history):
        text = formatted(job(spark, sf001))
        assert "Python" not in text and "MapInPandas" not in text, job.__name__
