"""Name standardisation and file-name rules against plain-Python statements of them."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from registry_lake.functions.text import ACCENTED, BASE_LETTERS, standardize_text

SETTINGS = settings(max_examples=10, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def standardized(s: str | None) -> str | None:
    if s is None:
        return None
    s = s.translate(str.maketrans(ACCENTED, BASE_LETTERS)).upper()
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", s).strip(" ")


def logical(name: str) -> str:
    stem, dot, ext = name.rpartition(".")
    if not dot:
        stem, ext = name, ""
    else:
        ext = "." + ext
    return re.sub(r"[0-9]+$", "", stem).strip(" ") + ext


NAMES = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("aZçÃé É'- \t\nSAO0")),
                                     max_size=12))
FILES = st.text(alphabet=st.sampled_from(list("tbE12090. _csvCSV")), min_size=1, max_size=14)


@SETTINGS
@given(values=st.lists(NAMES, min_size=10, max_size=40))
def test_standardize_matches_rule_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    out = df.select("s", standardize_text("s").alias("t")).select(
        "s", "t", standardize_text("t").alias("u")).collect()
    for row in out:
        assert row.t == standardized(row.s), repr(row.s)
        assert row.u == row.t
