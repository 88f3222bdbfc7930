"""Learning a code from the other codes of a row (naive Bayes), each row judged by all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.sources.tables import bounded_dimension

# Added to every count, so that a trait never seen with a label doesn't rule it out.
SMOOTHING = 0.1
# Logarithms are added as whole numbers of this part: sums don't depend on the order of rows.
PART = 1_000_000


def predict_label(rows: DataFrame, key: str, label: str = "label", votes: str = "votes") -> DataFrame:
    """``key`` and the most likely ``predicted`` label of every row.

    ``votes`` is an array of arrays of different texts, such as ``[[colour=red], [sells=tea, sells=milk]]``:
    the traits of one array share a vote, so that a long list doesn't drown the others. ``label`` is
    NULL where it is unknown. A row's own label is taken out of all counts before the row is judged
    and so has no part in its prediction. Equally likely labels go to the smaller one; the prediction
    is NULL where no other row has a label. ``key`` must be unique.

    Labels and traits are codes: what is kept and joined is one count for each pair of them.
    """
    labelled = rows.where(F.col(label).isNotNull())
    labels = labelled.groupBy(F.col(label).alias("candidate")).agg(F.count(F.lit(1)).alias("n")).select(
        F.collect_list(F.struct("candidate", "n"))).scalar()
    pairs = labelled.select(F.col(label).alias("candidate"), F.explode(F.flatten(votes)).alias("trait")).groupBy(
        "trait", "candidate").agg(F.count(F.lit(1)).alias("n"))
    part = lambda c: F.round(c * PART).cast("bigint").alias("part")
    others = F.col("n") - F.when(F.col("own") == F.col("candidate"), 1).otherwise(0)

    # With others = all rows of a label, a trait seen n times with it has the likelihood
    # (n + SMOOTHING) / (others + 2 * SMOOTHING). What holds for n = 0 is added once for each label.
    cast = F.size(F.filter(votes, lambda v: F.size(v) > 0))
    prior = rows.select(key, F.col(label).alias("own"), cast.alias("cast"), F.inline_outer(labels)).select(
        key, F.when(others > 0, F.col("candidate")).alias("candidate"),
        part(F.when(others > 0, F.log(others) - F.col("cast") * F.log(others + 2 * SMOOTHING))))
    evidence = rows.select(key, F.col(label).alias("own"), F.explode(votes).alias("vote")).select(
        key, "own", F.size("vote").alias("share"), F.explode("vote").alias("trait")
    ).join(bounded_dimension(pairs), "trait").where(others > 0).select(
        key, "candidate", part(F.log(others / SMOOTHING + 1) / F.col("share")))
    likely = prior.unionByName(evidence).groupBy(key, "candidate").agg(F.sum("part").alias("likely"))
    order = F.when(F.col("candidate").isNotNull(), F.struct(-F.col("likely"), "candidate"))
    return likely.groupBy(key).agg(F.min_by("candidate", order).alias("predicted"))
