"""Text quality by a sparse ensemble of rules.

Shallow decision trees are grown on simple statistics of labelled texts. Every
path into a tree is a rule: a few thresholds that must hold together. A logistic
regression with a lasso penalty weighs the rules and drops most of them. What is
left is compiled into one Spark column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import held_out, stored, unit_hash

#: Labelled documents learned from, as an expected number.
TRAINING_DOCUMENTS = 12_000
TREES, DEPTH = 20, 3
#: Weight of the lasso penalty.
PENALTY = 0.001

#: Statistics of a text; all are shares or averages, so that they do not depend on its length.
STATISTICS = {
    "symbols": r"regexp_count(text, '[^\\p{L}\\p{N}\\s.,;:?()\\x22\\x27-]') / n_chars",
    "capitals": r"regexp_count(text, '\\p{Lu}') / n_chars",
    "digits": r"regexp_count(text, '[0-9]') / n_chars",
    "word_length": "n_chars / n_words",
    "different_words": "size(array_distinct(words)) / n_words",
    "lone_marks": r"regexp_count(text, '(?<=\\s)[^\\p{L}\\p{N}\\s](?=\\s)') / n_words",
}

Rule = tuple[tuple[str, str, float], ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules over :data:`STATISTICS`, and the score of a text for which none holds."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The probability of good quality, over columns named like the statistics."""
        total = sum((holds(rule).cast("double") * w for rule, w in self.weights.items()), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule) -> Column:
    """A rule as a condition on columns."""
    condition = F.lit(True)
    for name, sign, limit in rule:
        condition = condition & (F.col(name) <= limit if sign == "<=" else F.col(name) > limit)
    return condition


def statistics(docs: DataFrame, *others: str) -> DataFrame:
    """The columns ``others`` and the statistics of ``text``; null counts as empty."""
    texts = docs.select(*others, F.coalesce("text", F.lit("")).alias("text")).withColumn("words", F.split("text", r"\s+"))
    sized = texts.withColumns({"n_chars": F.greatest(F.length("text"), F.lit(1)), "n_words": F.size("words")})
    return sized.select(*others, *(F.expr(sql).cast("double").alias(name) for name, sql in STATISTICS.items()))


def tree_rules(forest: str) -> list[Rule]:
    """The rules of all paths in a forest's printed trees."""
    names = list(STATISTICS)
    rules: dict[Rule, None] = {}
    path: list[tuple[int, tuple[str, str, float]]] = []
    for indent, feature, sign, limit in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", forest, re.MULTILINE):
        path = [step for step in path if step[0] < len(indent)] + [(len(indent), (names[int(feature)], sign, float(limit)))]
        rules[tuple(sorted({condition for _, condition in path}))] = None
    return list(rules)


def train(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Learn from a bounded sample of labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good); rows without either
    are left out and a document with several labels has the lowest. With
    labels of one class, or none, the ensemble has no rules.
    """
    known = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    share = TRAINING_DOCUMENTS / max(1, known.count())
    chosen = stored(known.filter(unit_hash(F.lit("quality"), F.col("doc_id")) < share), "quality-labels")
    sample = docs.select("doc_id", "text").join(chosen, "doc_id")
    sample = stored(statistics(sample, "label").repartition(4), "quality-sample")
    good, rows = sample.agg(F.sum("label"), F.count("*")).first()
    if not rows or good in (0, rows):
        return RuleEnsemble(0.0 if not rows else 4.0 if good else -4.0, {})

    features = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(sample)
    forest = RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=1).fit(features)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleEnsemble(0.0, {})
    applied = sample.select("label", *(holds(rule).cast("double").alias(f"rule{i}") for i, rule in enumerate(rules)))
    table = VectorAssembler(inputCols=applied.columns[1:], outputCol="features").transform(applied)
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=PENALTY, maxIter=50).fit(table)
    weights = {rule: float(w) for rule, w in zip(rules, lasso.coefficients) if w}
    return RuleEnsemble(float(lasso.intercept), weights)


def score_quality(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of ``docs``, from its text alone."""
    return statistics(docs, "doc_id").select("doc_id", ensemble.score().alias("score"))
