"""Report export: one JSON or XML document for the bundle, or one dataset per report.

Document layout. JSON: an array of one-key objects ``{report: [rows]}`` in
bundle order, rows as objects with the report's columns in order and NULL as
``null``. XML: ``<Result>`` holding one ``<sort>`` per report, whose
``<sort_type_value>`` holds the report name followed by one ``<data>`` per
row with one child per column, NULL as ``None``, text escaped.

A document is a folder of part files, written by all tasks from sorted records;
joined in name order they are the document. Each record is one text line. JSON
ignores the line breaks; the XML lines break inside a ``<data`` start tag
(``<data`` newline ``>``), which XML allows, so no text node is added to the
mixed content.

Reading a document back gives every line its position in the file from the
per-partition line counts, so positions within a report come out without
collecting the document anywhere.

Reports too large for one document go to the dataset writers, one folder per
report written by all tasks in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.plans.reports import ranked, to_long
from lodgeflow.session import materialize
from lodgeflow.schema import BUNDLE_COLUMNS, OUTPUT_FORMATS, REPORT_NAMES, REPORTS

_COLUMN_TYPES = dict(BUNDLE_COLUMNS)


# ---- row text -------------------------------------------------------------------------


def json_row(columns: tuple[str, ...]) -> Column:
    """A row as a JSON object with the given columns in order, NULL written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def xml_escape(text: Column) -> Column:
    """Text for an element; line breaks are written as references, so a row stays on its line."""
    for plain, written in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\n", "&#10;"), ("\r", "&#13;")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def xml_children(columns: tuple[str, ...]) -> Column:
    """The children of a ``<data>`` element: one element per column, NULL as None."""
    parts = []
    for c in columns:
        parts += [F.lit(f"<{c}>"), xml_escape(F.coalesce(F.col(c).cast("string"), F.lit("None"))), F.lit(f"</{c}>")]
    return F.concat(*parts)


# ---- documents --------------------------------------------------------------------------


def _rows(frames: dict[str, DataFrame], render) -> DataFrame:
    """All report rows as ``(report_idx, rank, text)``."""
    out = None
    for idx, name in enumerate(REPORT_NAMES):
        if name not in frames:
            continue
        part = ranked(name, frames[name]).select(
            F.lit(idx).alias("report_idx"), F.col("rank"), render(REPORTS[name]).alias("text")
        )
        out = part if out is None else out.unionByName(part)
    return out


def _last_ranks(rows: DataFrame) -> dict[int, int]:
    """Highest rank per report (at most one small row per report)."""
    return {r["report_idx"]: r["last"] for r in rows.groupBy("report_idx").agg(F.max("rank").alias("last")).collect()}


def _lookup(mapping: dict[int, object], key: Column, default) -> Column:
    expr = F.lit(default)
    for k, v in mapping.items():
        expr = F.when(key == F.lit(k), F.lit(v)).otherwise(expr)
    return expr


def _write_lines(records: DataFrame, path: str) -> None:
    """Write records by ``(report_idx, kind, rank)``; the files, joined in name order, are the document."""
    records.orderBy("report_idx", "kind", "rank").select("text").write.mode("overwrite").text(path)


def write_json_document(frames: dict[str, DataFrame], path: str) -> None:
    """Write the bundle as one JSON document (overwriting ``path``)."""
    spark = next(iter(frames.values())).sparkSession
    rows = _rows(frames, json_row)
    first = {}
    # lowest rank per report decides which row carries no leading comma
    for r in rows.groupBy("report_idx").agg(F.min("rank").alias("first")).collect():
        first[r["report_idx"]] = r["first"]
    text = F.when(F.col("rank") == _lookup(first, F.col("report_idx"), None), F.col("text")).otherwise(
        F.concat(F.lit(","), F.col("text"))
    )
    body = rows.select("report_idx", F.lit(1).alias("kind"), "rank", text.alias("text"))
    heads = [
        (idx, 0, 0, ("[" if idx == 0 else "]},") + '{"' + name + '":[')
        for idx, name in enumerate(REPORT_NAMES)
    ] + [(len(REPORT_NAMES), 0, 0, "]}]")]
    head = spark.createDataFrame(heads, "report_idx int, kind int, rank long, text string")
    _write_lines(body.unionByName(head), path)


def write_xml_document(frames: dict[str, DataFrame], path: str) -> None:
    """Write the bundle as one XML document (overwriting ``path``)."""
    spark = next(iter(frames.values())).sparkSession
    rows = _rows(frames, xml_children)
    last = _last_ranks(rows)
    names = list(REPORT_NAMES)

    def opening(start: int) -> str:
        # closes nothing; opens reports from ``start`` on: empty ones whole, the first non-empty up to "<data"
        out = ""
        for idx in range(start, len(names)):
            if idx in last:
                return out + f"<sort><sort_type_value>{names[idx]}<data"
            out += f"<sort><sort_type_value>{names[idx]}</sort_type_value></sort>"
        return out + "</Result>"

    after_last = {idx: "</sort_type_value></sort>" + opening(idx + 1) for idx in last}
    suffix = F.when(
        F.col("rank") == _lookup(last, F.col("report_idx"), None),
        _lookup(after_last, F.col("report_idx"), ""),
    ).otherwise(F.lit("<data"))
    body = rows.select(
        "report_idx",
        F.lit(1).alias("kind"),
        "rank",
        F.concat(F.lit(">"), F.col("text"), F.lit("</data>"), suffix).alias("text"),
    )
    head = spark.createDataFrame([(-1, 0, 0, "<Result>" + opening(0))], "report_idx int, kind int, rank long, text string")
    _write_lines(body.unionByName(head), path)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` with ``line``: their 0-based position, files taken in name order.

    A task may read several files, and in any order, so lines are counted
    within each block of a file and the blocks are put in order afterwards.
    """
    lines = materialize(
        spark.read.text(path).select(
            "value",
            F.col("_metadata.file_name").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_id"),
        ),
        "lines",
    )
    blocks = lines.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    # one row per block: the number of lines before it; longer names have higher part numbers
    earlier = Window.orderBy(F.length("_file"), "_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return lines.join(F.broadcast(offsets), ["_file", "_block"]).select(
        "value", (F.col("_before") + F.col("_id") - F.col("_first")).alias("line")
    )


def _read_document(
    spark: SparkSession,
    path: str,
    mentioned: Column,
    opened: Column,
    is_row: Column,
    row_text: Column,
    room_id: Column,
    text_name: str,
) -> DataFrame:
    lines = numbered_lines(spark, path)
    # lines naming a report (at most one per report plus the first line) come to the driver
    marks = sorted(
        (r["line"], r["names"], r["open"])
        for r in lines.select("line", mentioned.alias("names"), opened.alias("open"))
        .where(F.size("names") > 0)
        .collect()
    )
    seen: list[str] = []
    boundaries: list[tuple[int, str]] = []
    for line, names, open_names in marks:
        seen += list(names)
        if open_names:
            boundaries.append((line, open_names[-1]))
    report = F.lit(None).cast("string")
    for line, name in boundaries:
        report = F.when(F.col("line") > F.lit(line), F.lit(name)).otherwise(report)
    rows = lines.where(is_row).select(
        report.alias("report"), "line", room_id.alias("room_id"), row_text.alias(text_name)
    )
    # one row per report: bounded by the number of reports
    starts = rows.groupBy("report").agg(F.min("line").alias("_start"))
    found = rows.join(F.broadcast(starts), "report").select(
        "report",
        "room_id",
        (F.col("line") - F.col("_start")).cast("int").alias("position"),
        text_name,
    )
    with_rows = {r["report"] for r in starts.collect()}
    empty = [(n, None, None, None) for n in dict.fromkeys(seen) if n not in with_rows]
    schema = T.StructType(
        [
            T.StructField("report", T.StringType()),
            T.StructField("room_id", T.IntegerType()),
            T.StructField("position", T.IntegerType()),
            T.StructField(text_name, T.StringType()),
        ]
    )
    return found.unionByName(spark.createDataFrame(empty, schema))


def read_json_document(spark: SparkSession, path: str) -> DataFrame:
    """A written JSON document as ``(report, room_id, position, row_json)``; empty reports give one NULL row."""
    value = F.col("value")
    opened = F.regexp_extract_all(value, F.lit(r'\{"([a-z_]+)":\['), 1)
    is_row = value.rlike(r"^,?\{\"room_id\"")
    row = F.regexp_replace(value, r"^,", "")
    room_id = F.get_json_object(row, "$.room_id").cast("int")
    return _read_document(spark, path, opened, opened, is_row, row, room_id, "row_json")


def read_xml_document(spark: SparkSession, path: str) -> DataFrame:
    """A written XML document as ``(report, room_id, position, row_xml)``; empty reports give one NULL row."""
    value = F.col("value")
    mentioned = F.regexp_extract_all(value, F.lit(r"<sort_type_value>([a-z_]+)"), 1)
    # a report is open at the end of a line when its name is followed by "<data" there
    opened = F.regexp_extract_all(value, F.lit(r"<sort_type_value>([a-z_]+)<data$"), 1)
    is_row = value.startswith(">") & value.contains("</data>")
    row = F.concat(F.lit("<data"), F.substring_index(value, "</data>", 1), F.lit("</data>"))
    room_id = F.regexp_extract(row, r"<room_id>(-?[0-9]+)</room_id>", 1).try_cast("int")
    return _read_document(spark, path, mentioned, opened, is_row, row, room_id, "row_xml")


# ---- datasets ---------------------------------------------------------------------------


def write_json_datasets(frames: dict[str, DataFrame], path: str) -> None:
    """Each report as its own JSON dataset under ``path/<report>``, NULL written as null."""
    for name, frame in frames.items():
        frame.select(*REPORTS[name]).write.mode("overwrite").option("ignoreNullFields", False).json(f"{path}/{name}")


def read_json_datasets(spark: SparkSession, path: str, names=REPORT_NAMES) -> DataFrame:
    out = None
    for name in names:
        schema = T.StructType([T.StructField(c, _COLUMN_TYPES[c]) for c in REPORTS[name]])
        part = to_long(name, spark.read.schema(schema).json(f"{path}/{name}"))
        out = part if out is None else out.unionByName(part)
    return out


def write_xml_datasets(frames: dict[str, DataFrame], path: str) -> None:
    """Each report as its own XML dataset under ``path/<report>``: one ``<data>`` per row, NULL as None."""
    for name, frame in frames.items():
        (
            frame.select(*REPORTS[name])
            .write.mode("overwrite")
            .format("xml")
            .options(rootTag="Result", rowTag="data", nullValue="None")
            .save(f"{path}/{name}")
        )


def read_xml_datasets(spark: SparkSession, path: str, names=REPORT_NAMES) -> DataFrame:
    """Every written ``<data>`` element with each child's text as written."""
    out = None
    for name in names:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in REPORTS[name]])
        part = spark.read.format("xml").option("rowTag", "data").option("ignoreSurroundingSpaces", False).schema(schema).load(f"{path}/{name}")
        part = part.select(
            F.lit(name).alias("report"),
            *[(F.col(c) if c in REPORTS[name] else F.lit(None).cast("string")).alias(c) for c, _ in BUNDLE_COLUMNS],
        )
        out = part if out is None else out.unionByName(part)
    return out


# ---- export ---------------------------------------------------------------------------


class UnsupportedFormat(ValueError):
    pass


def check_format(output_format: str | None) -> str:
    """Only exactly 'json' or 'xml' is accepted."""
    if output_format not in OUTPUT_FORMATS:
        raise UnsupportedFormat(f"{output_format!r} is not a supported output format (json, xml)")
    return output_format


def write_document(frames: dict[str, DataFrame], output_format: str, path: str) -> None:
    if check_format(output_format) == "json":
        write_json_document(frames, path)
    else:
        write_xml_document(frames, path)


def read_document(spark: SparkSession, output_format: str, path: str, text_name: str = "row_text") -> DataFrame:
    frame = read_json_document(spark, path) if check_format(output_format) == "json" else read_xml_document(spark, path)
    return frame.withColumnRenamed(frame.columns[-1], text_name)
