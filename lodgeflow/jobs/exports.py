"""Export jobs: the report bundle over the stored tables written as documents or datasets.

Each job writes under a new folder of the session's checkpoint folder (or
the ``path`` given) and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.plans.reports import report_frames
from lodgeflow.session import fresh_dir
from lodgeflow.sinks import documents as D
from lodgeflow.sources.tables import kept_rooms, kept_students


def _frames(spark: SparkSession, folder: str):
    return report_frames(kept_rooms(spark, folder), kept_students(spark, folder))


def json_report_document(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The bundle as one JSON document, read back row by row."""
    path = path or fresh_dir(spark, "export") + "/result.json"
    D.write_json_document(_frames(spark, folder), path)
    return D.read_json_document(spark, path)


def xml_report_document(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The bundle as one XML document, read back element by element."""
    path = path or fresh_dir(spark, "export") + "/result.xml"
    D.write_xml_document(_frames(spark, folder), path)
    return D.read_xml_document(spark, path)


def json_report_dataset(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Each report as its own JSON dataset, read back as one long table."""
    path = path or fresh_dir(spark, "export-json")
    D.write_json_datasets(_frames(spark, folder), path)
    return D.read_json_datasets(spark, path)


def xml_report_dataset(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Each report as its own XML dataset, read back with every value as written."""
    path = path or fresh_dir(spark, "export-xml")
    D.write_xml_datasets(_frames(spark, folder), path)
    return D.read_xml_datasets(spark, path)


def export_reports(spark: SparkSession, folder: str, output_format: str | None = "json", path: str | None = None) -> DataFrame:
    """Export the bundle in ``output_format`` (exactly 'json' or 'xml'), replacing earlier output.

    An unsupported format fails before anything is read or written.
    """
    D.check_format(output_format)
    path = path or fresh_dir(spark, "export") + f"/result.{output_format}"
    D.write_document(_frames(spark, folder), output_format, path)
    return D.read_document(spark, output_format, path, "row_text")
