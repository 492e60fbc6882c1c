"""Upload jobs: parse uploaded JSON files, load them, and export the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.jobs.loads import open_store
from lodgeflow.plans.reports import report_frames
from lodgeflow.plans.store import Store
from lodgeflow.plans.upload import load_uploads
from lodgeflow.session import fresh_dir
from lodgeflow.sinks import documents as D
from lodgeflow.sources import json_files as J
from lodgeflow.sources import tables as S


def json_array_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Elements of every well-formed uploaded array, every field as text, with their position."""
    return J.json_array_scan(S.upload_files(spark, folder))


def malformed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads that are not one strict JSON array of objects."""
    return J.malformed_files(S.upload_files(spark, folder))


def uploaded_store(spark: SparkSession, folder: str, path: str | None = None) -> Store:
    """A store created from the folder's stored tables, after loading its uploaded files."""
    store = open_store(spark, folder, path)
    load_uploads(store, S.upload_files(spark, folder))
    return store


def upload_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stored students after loading the uploaded files."""
    return uploaded_store(spark, folder).students().select("id", "name", "birthday", "sex", "room")


def upload_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every uploaded element (or unparsable file) the upload load did not store, with the reason."""
    return uploaded_store(spark, folder).table("upload_rejects")


def upload_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload run: status and rows added."""
    return uploaded_store(spark, folder).upload_log()


def load_and_export(spark: SparkSession, folder: str, output_format: str, path: str | None = None) -> DataFrame:
    """The whole job: load the uploads, run the four reports, write one document, read it back."""
    D.check_format(output_format)
    store = uploaded_store(spark, folder)
    frames = report_frames(store.rooms(), store.students())
    path = path or fresh_dir(spark, "export") + f"/result.{output_format}"
    D.write_document(frames, output_format, path)
    if output_format == "json":
        return D.read_json_document(spark, path)
    return D.read_xml_document(spark, path)


def load_and_export_json(spark: SparkSession, folder: str) -> DataFrame:
    """Load uploaded files and write the reports as one JSON document."""
    return load_and_export(spark, folder, "json")


def load_and_export_xml(spark: SparkSession, folder: str) -> DataFrame:
    """Load uploaded files and write the reports as one XML document."""
    return load_and_export(spark, folder, "xml")


def upload_reject_reasons(store: Store, files: DataFrame) -> DataFrame:
    """Per upload run, file kind and reason, how many elements (or whole unparsable files) were skipped."""
    runs = files.select("file_id", "upload_run")
    return (
        store.table("upload_rejects")
        .join(runs, "file_id", "inner")
        .groupBy("upload_run", "kind", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def upload_reject_reasons_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload run, file kind and reason, the number of skipped elements of the folder's uploads."""
    return upload_reject_reasons(uploaded_store(spark, folder), S.upload_files(spark, folder))
