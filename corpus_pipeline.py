"""The corpus pipeline: from raw documents to token counts, one stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.llm import byte_bpe, jobs, line_runs, mixing, quality_rules, simhash
from lodgeflow.llm.texts import documents, in_fold
from lodgeflow.session import materialize
from lodgeflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents of poor quality."""
    return quality_rules.keep_good(docs, read_table(spark, folder, "labels"), ~in_fold("doc_id", 2, 4))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deletes passages that an earlier document or line already holds."""
    return line_runs.drop_repeats(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats documents of languages that fall short of their share of the tokens."""
    return mixing.repeat_documents(docs, jobs.language_rates(docs))


def count_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes every document, decodes it again, and returns token counts and digests."""
    return byte_bpe.round_trip(docs, jobs.token_ranks())


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_repeated_passages),
    ("near_dedup", keep_one_of_each),
    ("mixing", mix_languages),
    ("tokens", count_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each stage's rows are written before the next one reads them."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
