"""What the text operators share: reading documents, folds and word splitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def text_rows(docs: DataFrame) -> DataFrame:
    """``(doc_id, text)`` with a null text as the empty text; rows without an id are left out."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text")
    )


def in_fold(doc_id: Column | str, fold: int, folds: int) -> Column:
    """Whether a document belongs to ``fold``, by the CRC-32 of its id written as text."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(key.cast("string").cast("binary")) % folds == fold


def words(text: str) -> list[bytes]:
    """The words of a text, A-Z lower-cased: runs of bytes other than the six ASCII spaces."""
    return text.encode().lower().split()


def map_texts(rows: DataFrame, derive: Callable[[list[str]], dict], schema: str) -> DataFrame:
    """``doc_id`` and what ``derive`` returns for each text, computed in small batches.

    Arrow batches are cut by rows, not bytes, so texts are handed on in pieces
    of at most about four million characters (or one text).
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sizes = frame["text"].str.len().cumsum() // 4_000_000
            for _, part in frame.groupby(sizes, sort=False):
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), **derive(part["text"].tolist())})

    return rows.select("doc_id", "text").mapInPandas(run, f"doc_id long, {schema}")
