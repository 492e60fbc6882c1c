"""Ready-made jobs: each applies one operator to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm import (
    byte_bpe,
    byte_model,
    divergence,
    edit_prints,
    exact_dedup,
    leaks,
    line_runs,
    mixing,
    quality_rules,
    simhash,
    toxicity,
)
from lodgeflow.llm.texts import documents, in_fold
from lodgeflow.session import materialize
from lodgeflow.sources.tables import read_table

#: Share of all tokens that each language is to have in the mix.
LANGUAGE_SHARES = {"en": 0.55, "fr": 0.17, "de": 0.16, "es": 0.12}
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def token_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The vocabulary of the token jobs; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    return byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and the next document, and their groups."""
    compared = materialize(edit_prints.compare_edited(documents(spark, folder)), "edit-prints")
    groups = edit_prints.near_duplicates(compared.select("doc_id", "fingerprint"))
    return compared.join(groups.distinct(), "doc_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash in hexadecimal and the smallest ``doc_id`` of its near-duplicates."""
    found = simhash.near_duplicates(documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded."""
    return byte_bpe.round_trip(documents(spark, folder), token_ranks())


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a fifth of the documents is held out from learning."""
    held_out = in_fold("doc_id", 1, 5)
    scores = byte_model.score_texts(documents(spark, folder), ~held_out)
    return scores.withColumn("held_out", held_out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality; a quarter of the documents is held out from learning."""
    held_out = in_fold("doc_id", 2, 4)
    scores = quality_rules.score_quality(documents(spark, folder), read_table(spark, folder, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic; a quarter of the documents is held out from learning."""
    held_out = in_fold("doc_id", 2, 4)
    scores = toxicity.score_toxicity(documents(spark, folder), read_table(spark, folder, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages that repeat earlier ones."""
    return line_runs.drop_repeats(documents(spark, folder))


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to read each document for the languages to reach their shares; none is left out."""
    return language_rates(documents(spark, folder))


def language_rates(docs: DataFrame) -> DataFrame:
    """Rates of at least 1; the languages of documents that state theirs are learnt from."""
    labelled = docs.select("text", F.col("lang").alias("domain"))
    return mixing.mix_rates(docs, labelled, LANGUAGE_SHARES, least=1.0)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats the benchmark, and which items it does."""
    found = leaks.find_leaks(documents(spark, folder), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are, and the words that set each of them apart."""
    return divergence.compare_sources(documents(spark, folder))
