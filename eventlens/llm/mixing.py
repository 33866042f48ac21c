"""Mixing sources to target weights by Poisson replication.

Each document is repeated a random number of times whose mean brings its source
to the target weight. The number comes from inverting the Poisson distribution
at a hash of the document, so a rerun gives the same mix and no document needs
to know of another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import columns, stored, unit_hash


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... up to where the rest is negligible."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 12).cast("int")

    def step(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k.cast("double"))
        total = F.element_at(state["steps"], -1) + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), F.array_append(state["steps"], total).alias("steps"))

    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("steps"))
    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda state: state["steps"])


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None, power: float, size: float) -> DataFrame:
    """``source``, its mean number of copies ``rate``, and the ``steps`` of its distribution."""
    counts = stored(docs.groupBy(F.col("source").cast("string").alias("source")).agg(F.count("*").cast("double").alias("documents")), "source-counts")
    if weights is None:
        weight = F.pow("documents", F.lit(power))
    else:
        known = F.create_map(*(F.lit(x) for item in weights.items() for x in item)) if weights else F.lit(None).cast("map<string,double>")
        weight = F.coalesce(known[F.col("source")].cast("double"), F.lit(0.0))
    weighted = counts.withColumn("weight", weight)
    total, all_weights = weighted.agg(F.sum("documents"), F.sum("weight")).first()
    if not all_weights:
        return weighted.limit(0).select("source", F.lit(0.0).alias("rate"), F.array(F.lit(1.0)).alias("steps"))
    rate = F.col("weight") / F.lit(all_weights) * F.lit(size * total) / F.col("documents")
    rates = weighted.filter("weight > 0").select("source", rate.alias("rate"))
    return stored(rates.withColumn("steps", poisson_steps(F.col("rate"))), "source-rates")


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.5, size: float = 1.0, seed: int = 0
) -> DataFrame:
    """Repeat documents so that sources reach their target weights, in random order.

    ``weights`` maps sources to their share of the result (they need not add
    up to 1); sources it does not name are left out. Without it, a source
    weighs the ``power`` of its number of documents, which lifts small sources.
    ``size`` is the expected number of rows relative to ``docs``.

    All columns stay and ``copy`` (from 0) is added, in place of a column of
    that name. A null source is a source of its own. Rows equal in id and text
    are repeated equally often.
    """
    rates = repetition_rates(docs, weights, power, size)
    # The documents' own columns stay in one struct, so that none can clash with the columns added here.
    whole = docs.select(
        F.struct(*columns(c for c in docs.columns if c != "copy")).alias("doc"),
        F.col("source").cast("string").alias("of_source"),
        unit_hash(F.lit(seed), F.col("doc_id"), F.col("text")).alias("draw"),
    )
    copies = F.size(F.filter("steps", lambda step: step < F.col("draw")))
    repeated = (
        whole.join(rates, F.col("of_source").eqNullSafe(F.col("source")))
        .select("doc", "draw", F.posexplode(F.array_repeat(F.lit(0), copies)).alias("copy", "unused"))
        .withColumn("order", F.xxhash64(F.lit(seed), "draw", "copy"))
    )
    return repeated.repartition("order").sortWithinPartitions("order").select("doc.*", "copy")
