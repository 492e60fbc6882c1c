"""Mixes documents so that each domain reaches its share of the tokens.

A classifier trained on a table of labelled rows says how likely each document
belongs to each domain, so a document may count towards several. Every document
then gets a rate, the number of times it is to be read. The rates are the
nonnegative least-squares fit of the expected tokens per domain to the targets,
found by projected gradient steps.

A step is one number per domain, found from a few sums over all documents. A
document's rate follows from its domain likelihoods and the steps so far, so no
rates are stored in between.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.texts import text_rows
from lodgeflow.session import materialize

#: Labelled rows to learn from per domain, about; of more, a part chosen by hash is used.
FIT_ROWS = 1250
FEATURES = 1 << 13
#: Largest distance from a target that ends the search, as a share of all tokens.
CLOSE = 1e-4


def token_counts(docs: DataFrame) -> DataFrame:
    """``(doc_id, words, tokens)``: lower-cased words and their number."""
    words = F.filter(F.split(F.lower("text"), r"\s+"), lambda word: word != "")
    return text_rows(docs).select("doc_id", words.alias("words")).withColumn("tokens", F.size("words"))


def domain_likelihoods(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``(doc_id, tokens, shares)``: how likely each document belongs to each of ``domains``.

    ``labelled(text, domain)`` is learnt from. A domain without labelled rows
    has likelihood 0; without any labelled row all are equally likely.
    """
    known = labelled.where(F.col("domain").isin(domains) & (F.length("text") > 0)).select("text", "domain")
    counts = {row["domain"]: row["count"] for row in known.groupBy("domain").count().collect()}
    rows = token_counts(docs)
    if len(counts) < 2:
        even = [float(d in counts) if counts else 1 / len(domains) for d in domains]
        return rows.select("doc_id", "tokens", F.array(*map(F.lit, even)).alias("shares"))
    parts = {domain: min(1.0, FIT_ROWS / count) for domain, count in counts.items()}
    part = F.create_map(*(F.lit(item) for pair in parts.items() for item in pair))[F.col("domain")]
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * part)
    words = F.filter(F.split(F.lower("text"), r"\s+"), lambda w: w != "")
    sample = sample.select(words.alias("words"), "domain", (1 / part).alias("weight"))
    features = Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="counts", numFeatures=FEATURES),
            Normalizer(inputCol="counts", outputCol="features"),
        ]
    ).fit(sample)
    indexer = StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc").fit(sample)
    ready = indexer.transform(features.transform(sample)).select("features", "label", "weight").coalesce(8).cache()
    model = LogisticRegression(maxIter=30, regParam=1e-4, family="multinomial", weightCol="weight").fit(ready)
    ready.unpersist()
    scored = model.transform(features.transform(rows)).withColumn("likely", vector_to_array("probability"))
    place = {domain: i for i, domain in enumerate(indexer.labels)}
    shares = [F.col("likely")[place[d]] if d in place else F.lit(0.0) for d in domains]
    return scored.select("doc_id", "tokens", F.array(*shares).alias("shares"))


def fit_rates(members: DataFrame, wanted: list[float], least: float, most: float) -> Column:
    """The rate of a row of ``members(tokens, shares)`` as an expression over ``shares``.

    ``wanted`` are the domains' parts of all tokens. Starts from one reading of
    everything. A step follows the gradient, scaled by how much the rows that
    are free to move can do for each domain, and is halved while it does not
    help. Ends when every domain is close to its part, or no step helps.
    """
    size = len(wanted)
    shares = [F.col("shares")[k] for k in range(size)]
    have = members.agg(*(F.sum(F.col("tokens") * share) for share in shares)).first()
    total = sum(h or 0.0 for h in have)
    if not total:
        return F.lit(1.0)
    # Where no document may be left out, the fullest domain sets the size of the mix.
    ratios = [least * h / w if w else 0.0 for h, w in zip(have, wanted)]
    fullest = int(np.argmax(ratios)) if max(ratios) > total else None
    steps: list[np.ndarray] = []

    def rate() -> Column:
        start = F.lit(float(min(most, max(least, 1.0))))
        if not steps:
            return start

        def moved(rate: Column, step: Column) -> Column:
            back = sum((F.col("shares")[k] * step[k] for k in range(size)), F.lit(0.0))
            return F.least(F.greatest(rate - back, F.lit(float(least))), F.lit(float(most)))

        return F.aggregate(F.array(*(F.array(*map(F.lit, step.tolist())) for step in steps)), start, moved)

    def off_target() -> np.ndarray:
        read = members.withColumn("rate", rate())
        now = np.array(read.agg(*(F.sum(F.col("tokens") * share * F.col("rate")) for share in shares)).first())
        whole = total if fullest is None else now[fullest] / wanted[fullest]
        return (now - np.array(wanted) * whole) / whole

    off = off_target()
    while abs(off).max() > CLOSE:
        pull = sum((share * float(o) for share, o in zip(shares, off)), F.lit(0.0))
        free = ((F.col("rate") > least) | (pull < 0)) & ((F.col("rate") < most) | (pull > 0))
        moving = members.withColumn("rate", rate()).where(free)
        cells = [F.sum(F.col("tokens") * a * b) for a in shares for b in shares]
        reach = np.array([cell or 0.0 for cell in moving.agg(*cells).first()]).reshape(size, size) / total
        steps.append(np.linalg.lstsq(reach, off, rcond=1e-6)[0])
        while True:
            after = off_target()
            if (after**2).sum() < 0.9 * (off**2).sum():
                break
            steps[-1] = steps[-1] / 2
            if abs(steps[-1]).max() < CLOSE:
                return rate()
        off = after
    return rate()


def mix_rates(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], least: float = 0.0, most: float = float("inf")
) -> DataFrame:
    """``(doc_id, tokens, shares, rate)``: how often to read each document so that domains reach ``targets``.

    ``targets`` gives each domain's share of all tokens. With ``least`` 0 the
    mix has as many tokens as the documents; with a higher one it is as large
    as needed for no domain to shrink below that rate. Rates lie between ``least`` and
    ``most``, unbounded by default; targets out of reach are met as closely as these bounds allow. A
    null text counts as empty and has rate 1 or nearly so; repeated rows each
    count; rows without an id are left out; an empty table gives an empty result.
    """
    domains = list(targets)
    members = materialize(domain_likelihoods(docs, labelled, domains), "domain-shares")
    goal = sum(targets.values())
    rate = fit_rates(members, [targets[d] / goal for d in domains], least, most)
    shares = F.map_from_arrays(F.array(*map(F.lit, domains)), F.col("shares"))
    rated = members.withColumn("rate", rate)  # before `shares` becomes a map
    return rated.select("doc_id", "tokens", shares.alias("shares"), "rate")


def repeat_documents(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Each document as many times as its rate says, all columns kept.

    The part of a rate after the point is the chance of one more copy, drawn
    from the id, so a rerun gives the same rows. Documents without a rate
    appear once. Columns may have any names.
    """
    rates = rates.groupBy("doc_id").agg(F.max("rate").alias("rate"))
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(rates, "doc_id", "left")
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    copies = F.floor(F.coalesce("rate", F.lit(1.0)) + chance).cast("int")
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")
