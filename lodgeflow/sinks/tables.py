"""Parquet table output."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(frame: DataFrame, path: str, mode: str = "overwrite", read_back: bool = False) -> DataFrame | None:
    """Write ``frame`` as Parquet at ``path``; optionally return the written rows."""
    frame.write.mode(mode).parquet(path)
    if read_back:
        return frame.sparkSession.read.parquet(path)
    return None
