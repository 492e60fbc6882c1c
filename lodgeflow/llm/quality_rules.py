"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled rows. Every path from a tree's root is a
rule, a conjunction of bounds on statistics. A lasso logistic regression over
the rules keeps the few that matter, and those become one column expression,
so scoring needs no model on the executors and can be read as text.
"""

from __future__ import annotations

import operator
import re

import numpy as np
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.texts import map_texts, text_rows
from lodgeflow.session import materialize

#: Labelled rows to learn from, about; of more, a part chosen by hash is used.
FIT_ROWS = 50_000

STATISTICS = (
    "n_words", "word_length", "longest_word", "n_lines", "line_words", "kinds", "repeats", "repeat_share", "bars",
    "symbols", "symbol_share", "digit_share", "upper_share", "stop_share", "comma_share", "letter_share", "entropy",
)

_BYTES = np.arange(256)
_CLASS = {
    "bars": np.isin(_BYTES, list(b"|")),
    "symbols": np.isin(_BYTES, list(b"#$%&*@^~<>{}[]\\+=_`")),
    "digits": (_BYTES >= 48) & (_BYTES < 58),
    "upper": (_BYTES >= 65) & (_BYTES < 91),
    "letters": (_BYTES >= 97) & (_BYTES < 123) | (_BYTES >= 65) & (_BYTES < 91) | (_BYTES >= 128),
    "stops": np.isin(_BYTES, list(b".!?")),
    "commas": np.isin(_BYTES, list(b",;:")),
    "breaks": _BYTES == 10,
}


def statistics(text: str) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for one text; 0 throughout for an empty one."""
    data = text.encode()
    words = data.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    of = {name: int(counts[members].sum()) for name, members in _CLASS.items()}
    n, size = len(words), len(data)
    repeats = sum(map(operator.eq, words, words[1:]))
    share = counts[counts > 0] / size
    return (
        n, size / n, max(map(len, words)), of["breaks"] + 1, n / (of["breaks"] + 1), len(set(words)) / n, repeats,
        repeats / n, of["bars"], of["symbols"], of["symbols"] / n, of["digits"] / size, of["upper"] / n, of["stops"] / n,
        of["commas"] / n, of["letters"] / size, float(-(share * np.log2(share)).sum()),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and one column for each of ``STATISTICS``."""

    def run(texts: list[str]) -> dict:
        return dict(zip(STATISTICS, np.array([statistics(text) for text in texts], float).T))

    return map_texts(text_rows(docs), run, ", ".join(f"{name} double" for name in STATISTICS))


Rule = tuple[tuple[int, str, float], ...]


def tree_rules(description: str) -> set[Rule]:
    """Every path of the trees in a model's printed form, as bounds ``(statistic, '<=' or '>', value)``."""
    rules: set[Rule] = set()
    path: list[tuple[int, tuple[int, str, float]]] = []  # each bound with its indentation
    for line in description.splitlines():
        if "Tree " in line:
            path = []
        found = re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) ([-\d.eE]+)\)", line)
        if found:
            depth = len(found[1])
            path = [bound for bound in path if bound[0] < depth]
            path.append((depth, (int(found[3]), found[4], float(found[5]))))
            rules.add(tuple(sorted(bound for _, bound in path)))
    return rules


def rule_column(rule: Rule) -> Column:
    """1 where all bounds of the rule hold, else 0."""
    held = F.lit(True)
    for statistic, sign, value in rule:
        column = F.col(STATISTICS[statistic])
        held &= column <= value if sign == "<=" else column > value
    return held.cast("double")


def fit_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.001) -> tuple[float, dict[Rule, float]]:
    """The intercept and weights of the rules that predict ``label`` from the statistics.

    With one label only, or none, there are no rules and the intercept gives
    that label's share.
    """
    counts = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    base = float(np.log((good + 0.5) / (bad + 0.5)))
    if not good or not bad:
        return base, {}
    share = min(1.0, FIT_ROWS / (good + bad))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    features = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(sample)
    features = features.select(F.col("label").cast("double").alias("label"), "features", *STATISTICS).coalesce(8).cache()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=5, subsamplingRate=0.7, seed=1)
    rules = sorted(tree_rules(forest.fit(features).toDebugString))
    if not rules:
        return base, {}
    held = features.select("label", *(rule_column(rule).alias(f"r{i}") for i, rule in enumerate(rules)))
    held = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held).select("label", "features").cache()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(held)
    held.unpersist()
    features.unpersist()
    weights = lasso.coefficients.toArray()
    return float(lasso.intercept), {rule: float(w) for rule, w in zip(rules, weights) if w}


def score_column(intercept: float, rules: dict[Rule, float]) -> Column:
    total = F.lit(intercept)
    for rule, weight in rules.items():
        total += rule_column(rule) * weight
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, train: Column, threshold: float = 0.7) -> DataFrame:
    """``(doc_id, score, predicted)`` for every document, learning ``labels.quality`` where ``train`` holds.

    ``score`` is the likelihood of good quality, ``predicted`` is 1 from
    ``threshold`` on. A null text counts as empty and gets a score too; null
    labels are ignored; repeated rows are each scored; rows without an id are
    left out. Without any label to learn from every score is 0.5.
    """
    measured = materialize(text_statistics(docs), "text-statistics")
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("label"))
    labelled = materialize(measured.where(train).join(known, "doc_id"), "labelled-statistics")
    score = score_column(*fit_rules(labelled))
    return measured.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, train: Column, threshold: float = 0.7) -> DataFrame:
    """The documents whose predicted quality reaches ``threshold``, with their columns."""
    rejected = score_quality(docs, labels, train, threshold).where("predicted = 0").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
