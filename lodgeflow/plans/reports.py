"""The four room reports and the per-room summary they share.

Every report follows from one aggregate of students by room (count, sum,
lowest and highest age, female and male counts), joined to the rooms. The
aggregate runs before the join, so the shuffle carries one partial row per
room and map partition instead of student rows: a room holding a third of all
students costs no more than any other room. Rooms without students keep NULL
age figures and zero counts.

Inputs are DataFrames with the stored layouts: rooms ``(id, name)`` and
students ``(id, name, birthday, sex, room)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.ages import DEFAULT_AS_OF, age_years, as_of_literal, round_half_up
from lodgeflow.functions.text import format_count
from lodgeflow.schema import BUNDLE_COLUMNS, REPORT_NAMES, REPORTS
from lodgeflow.session import materialize

AsOf = dt.date | str | Column | None

# Default sizes of the two ranked reports.
LOWEST_AVERAGE_K = 6
WIDEST_RANGE_K = 5


def _rooms(rooms: DataFrame) -> DataFrame:
    return rooms.select(F.col("id").cast("int").alias("room_id"), F.col("name").alias("room_name"))


def student_ages(students: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Age in completed years of every student on ``as_of``: ``(id, room, age)``."""
    day = as_of_literal(as_of)
    return students.select(
        F.col("id").cast("int").alias("id"),
        F.col("room").cast("int").alias("room"),
        age_years(F.col("birthday"), day).alias("age"),
    )


def student_summary(students: DataFrame, as_of: AsOf = DEFAULT_AS_OF, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per-room partial figures over the students (partial aggregation before the shuffle)."""
    day = as_of_literal(as_of)
    keys = [*extra_keys, "room"]
    return (
        students.select(
            *extra_keys,
            F.col("room").cast("int").alias("room"),
            age_years(F.col("birthday"), day).alias("age"),
            F.col("sex"),
        )
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("age").alias("age_sum"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
            F.count_if(F.col("sex") == "F").alias("female"),
            F.count_if(F.col("sex") == "M").alias("male"),
        )
    )


def stats_from_summary(rooms: DataFrame, summary: DataFrame) -> DataFrame:
    """Join the per-room figures to the rooms, keeping rooms without students."""
    joined = _rooms(rooms).join(summary, F.col("room_id") == F.col("room"), "left")
    return finish_stats(joined)


def finish_stats(joined: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Final per-room figures from rooms left-joined to their partial figures."""
    return joined.select(
        *extra_keys,
        "room_id",
        "room_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("number_of_students"),
        (F.col("age_sum") / F.col("n")).cast("double").alias("mean_age"),
        F.col("min_age").cast("long").alias("min_age"),
        F.col("max_age").cast("long").alias("max_age"),
        F.coalesce(F.col("female"), F.lit(0)).cast("long").alias("female"),
        F.coalesce(F.col("male"), F.lit(0)).cast("long").alias("male"),
    )


def room_age_stats(rooms: DataFrame, students: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """One row per room: count, exact mean age, youngest and oldest age, female and male counts."""
    return stats_from_summary(rooms, student_summary(students, as_of))


# ---- projections of the shared summary -------------------------------------------------


def by_students_from(stats: DataFrame) -> DataFrame:
    return stats.select("room_id", "room_name", "number_of_students")


def room_average_age_from(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("number_of_students") > 0).select(
        "room_id", "room_name", round_half_up(F.col("mean_age")).alias("average_age")
    )


def by_minimal_average_age_from(stats: DataFrame, k: int = LOWEST_AVERAGE_K) -> DataFrame:
    return room_average_age_from(stats).orderBy(F.col("average_age").asc(), F.col("room_id").asc()).limit(k)


def room_age_range_from(stats: DataFrame) -> DataFrame:
    return stats.select(
        "room_id", "room_name", (F.col("max_age") - F.col("min_age")).cast("long").alias("age_difference")
    )


def by_age_difference_from(stats: DataFrame, k: int = WIDEST_RANGE_K) -> DataFrame:
    return (
        room_age_range_from(stats)
        .orderBy(F.col("age_difference").desc_nulls_last(), F.col("room_id").asc())
        .limit(k)
    )


def room_sex_counts_from(stats: DataFrame) -> DataFrame:
    return stats.select("room_id", "room_name", "number_of_students", "female", "male")


def both_sexes_from(stats: DataFrame) -> DataFrame:
    return (
        stats.where((F.col("female") > 0) & (F.col("male") > 0))
        .select(
            "room_id",
            "room_name",
            "number_of_students",
            format_count(F.col("female")).alias("female_students_number"),
            format_count(F.col("male")).alias("male_students_number"),
        )
        .orderBy("room_id")
    )


REPORT_BUILDERS = {
    "by_students": by_students_from,
    "by_minimal_average_age": by_minimal_average_age_from,
    "by_age_difference": by_age_difference_from,
    "that_have_both_sex_students": both_sexes_from,
}


# ---- the reports over rooms and students ------------------------------------------------


def by_students(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Every room with its number of students, empty rooms with 0."""
    return by_students_from(room_age_stats(rooms, students))


def by_minimal_average_age(rooms: DataFrame, students: DataFrame, as_of: AsOf = DEFAULT_AS_OF, k: int = LOWEST_AVERAGE_K) -> DataFrame:
    """The ``k`` occupied rooms with the lowest rounded mean age, lowest first."""
    return by_minimal_average_age_from(room_age_stats(rooms, students, as_of), k)


def by_age_difference(rooms: DataFrame, students: DataFrame, as_of: AsOf = DEFAULT_AS_OF, k: int = WIDEST_RANGE_K) -> DataFrame:
    """The ``k`` rooms with the widest age range, widest first, empty rooms last."""
    return by_age_difference_from(room_age_stats(rooms, students, as_of), k)


def that_have_both_sex_students(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Rooms with at least one female and one male student, by room id."""
    return both_sexes_from(room_age_stats(rooms, students))


def room_average_age(rooms: DataFrame, students: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    return room_average_age_from(room_age_stats(rooms, students, as_of))


def room_age_range(rooms: DataFrame, students: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    return room_age_range_from(room_age_stats(rooms, students, as_of))


def room_sex_counts(rooms: DataFrame, students: DataFrame) -> DataFrame:
    return room_sex_counts_from(room_age_stats(rooms, students))


def empty_rooms(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Rooms that no student belongs to (student rooms are deduplicated before the shuffle)."""
    occupied = students.select(F.col("room").cast("int").alias("room")).distinct()
    return _rooms(rooms).join(occupied, F.col("room_id") == F.col("room"), "left_anti")


def room_roster(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Every room joined to each of its students, plus one placeholder row per empty room.

    Written as an inner join plus the empty rooms rather than an outer join:
    an inner join lets adaptive execution split a very large room across tasks,
    which an outer join that must keep the rooms cannot.
    """
    r = _rooms(rooms)
    members = students.select(
        F.col("room").cast("int").alias("room"),
        F.col("id").cast("int").alias("student_id"),
        F.col("name").alias("student_name"),
        F.col("birthday").cast("timestamp_ntz").alias("birthday"),
        F.col("sex"),
    )
    matched = members.join(r, F.col("room") == F.col("room_id"), "inner").select(
        "room_id", "room_name", "student_id", "student_name", "birthday", "sex"
    )
    placeholders = empty_rooms(rooms, students).select(
        "room_id",
        "room_name",
        F.lit(None).cast("int").alias("student_id"),
        F.lit(None).cast("string").alias("student_name"),
        F.lit(None).cast("timestamp_ntz").alias("birthday"),
        F.lit(None).cast("string").alias("sex"),
    )
    return matched.unionByName(placeholders)


# ---- the bundle ------------------------------------------------------------------------


def to_long(report: str, frame: DataFrame) -> DataFrame:
    """A report as rows of the long bundle table, columns it lacks as NULL."""
    present = set(REPORTS[report])
    return frame.select(
        F.lit(report).alias("report"),
        *[
            (F.col(name).cast(dtype) if name in present else F.lit(None).cast(dtype)).alias(name)
            for name, dtype in BUNDLE_COLUMNS
        ],
    )


def report_frames(
    rooms: DataFrame, students: DataFrame, as_of: AsOf = DEFAULT_AS_OF, names=REPORT_NAMES
) -> dict[str, DataFrame]:
    """The named reports over one shared summary, in the order given.

    The per-room summary is written to the shared checkpoint folder first, so
    the students are read once, however many reports and jobs follow.
    """
    stats = materialize(room_age_stats(rooms, students, as_of), "room-stats")
    return {name: REPORT_BUILDERS[name](stats) for name in names}


def report_bundle(rooms: DataFrame, students: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The four reports as one long table tagged with the report name."""
    frames = report_frames(rooms, students, as_of)
    out = None
    for name, frame in frames.items():
        part = to_long(name, frame)
        out = part if out is None else out.unionByName(part)
    return out


def approx_age_quantiles_by_room(
    rooms: DataFrame, students: DataFrame, as_of: AsOf = DEFAULT_AS_OF, accuracy: int = 1000
) -> DataFrame:
    """Approximate age quartiles of every occupied room, from mergeable per-partition sketches.

    The rank error of each quartile is at most n / ``accuracy``; the count is exact.
    """
    ages = student_ages(students, as_of)
    per_room = ages.groupBy("room").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    known = _rooms(rooms).select("room_id")
    return per_room.join(known, F.col("room") == F.col("room_id"), "inner").select(
        "room_id",
        F.col("n").cast("long").alias("n"),
        F.col("q")[0].cast("long").alias("age_p25"),
        F.col("q")[1].cast("long").alias("age_p50"),
        F.col("q")[2].cast("long").alias("age_p75"),
    )


def report_order(name: str) -> list[Column]:
    """Row order of a report inside an exported document."""
    return {
        "by_students": lambda: [F.col("room_id").asc()],
        "by_minimal_average_age": lambda: [F.col("average_age").asc(), F.col("room_id").asc()],
        "by_age_difference": lambda: [F.col("age_difference").desc_nulls_last(), F.col("room_id").asc()],
        "that_have_both_sex_students": lambda: [F.col("room_id").asc()],
    }[name]()

# Reports whose size is capped by their definition (a top-k) rank rows with a window;
# the others use the unique room id as their rank.
BOUNDED_REPORTS = ("by_minimal_average_age", "by_age_difference")


def ranked(name: str, frame: DataFrame) -> DataFrame:
    """The report's rows with ``rank``: a long that orders them as the report does."""
    from pyspark.sql import Window

    if name in BOUNDED_REPORTS:
        return frame.withColumn("rank", F.row_number().over(Window.orderBy(*report_order(name))).cast("long"))
    return frame.withColumn("rank", F.col("room_id").cast("long"))


def stats_by_day(rooms: DataFrame, students: DataFrame, days: list[dt.date]) -> DataFrame:
    """The per-room summary for each of ``days`` (column ``as_of``).

    ``days`` are the distinct days requested by report runs, a short list.
    Students are read once and never repeated: a room needs one sum of ages
    per day, and its youngest and oldest follow from the outermost birthdays.
    Only the finished rows, one per room, are repeated for every day.
    """
    birthday = F.col("birthday")
    per_room = students.groupBy(F.col("room").cast("int").alias("room")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("birthday").alias("first_birthday"),
        F.max("birthday").alias("last_birthday"),
        F.count_if(F.col("sex") == "F").alias("female"),
        F.count_if(F.col("sex") == "M").alias("male"),
        F.array(*[F.sum(age_years(birthday, F.lit(day))) for day in days]).alias("age_sums"),
    )
    joined = materialize(_rooms(rooms).join(per_room, F.col("room_id") == F.col("room"), "left"), "room-days")
    by_day = joined.select("*", F.posexplode(F.array(*[F.lit(day) for day in days])).alias("_at", "as_of"))
    by_day = by_day.withColumns(
        {
            "age_sum": F.get("age_sums", F.col("_at")),
            "min_age": age_years(F.col("last_birthday"), F.col("as_of")),
            "max_age": age_years(F.col("first_birthday"), F.col("as_of")),
        }
    )
    return finish_stats(by_day, ("as_of",))


def reports_by_day(stats: DataFrame) -> DataFrame:
    """All four reports for every day of ``stats``, as the long table plus ``as_of``."""
    from pyspark.sql import Window

    def top(frame: DataFrame, name: str, k: int) -> DataFrame:
        w = Window.partitionBy("as_of").orderBy(*report_order(name))
        return frame.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")

    parts = {
        "by_students": stats.select("as_of", "room_id", "room_name", "number_of_students"),
        "by_minimal_average_age": top(
            stats.where(F.col("number_of_students") > 0).select(
                "as_of", "room_id", "room_name", round_half_up(F.col("mean_age")).alias("average_age")
            ),
            "by_minimal_average_age",
            LOWEST_AVERAGE_K,
        ),
        "by_age_difference": top(
            stats.select(
                "as_of", "room_id", "room_name", (F.col("max_age") - F.col("min_age")).cast("long").alias("age_difference")
            ),
            "by_age_difference",
            WIDEST_RANGE_K,
        ),
        "that_have_both_sex_students": stats.where((F.col("female") > 0) & (F.col("male") > 0)).select(
            "as_of",
            "room_id",
            "room_name",
            "number_of_students",
            format_count(F.col("female")).alias("female_students_number"),
            format_count(F.col("male")).alias("male_students_number"),
        ),
    }
    out = None
    for name, frame in parts.items():
        part = frame.select(
            "as_of",
            F.lit(name).alias("report"),
            *[
                (F.col(c).cast(t) if c in REPORTS[name] else F.lit(None).cast(t)).alias(c)
                for c, t in BUNDLE_COLUMNS
            ],
        )
        out = part if out is None else out.unionByName(part)
    return out


def valid_runs(runs: DataFrame) -> DataFrame:
    """Runs whose format is exactly json or xml and whose report names are all known."""
    known = F.array(*[F.lit(n) for n in REPORT_NAMES])
    return runs.where(
        F.col("output_format").isin("json", "xml")
        & F.forall(F.col("reports"), lambda name: F.array_contains(known, name))
    )


def reports_per_run(runs: DataFrame, rooms: DataFrame, students: DataFrame) -> DataFrame:
    """For every valid report run, its sections in list order with ages on the run's day."""
    sections = valid_runs(runs).select(
        "run_id", "as_of", F.posexplode("reports").alias("section", "report")
    )
    # distinct requested days: one small row per day, bounded by the run requests
    days = sorted(r["as_of"] for r in sections.select("as_of").distinct().collect())
    columns = ["run_id", "section", "report", *[c for c, _ in BUNDLE_COLUMNS]]
    if not days:
        return sections.select(
            "run_id", F.col("section").cast("int").alias("section"), "report",
            *[F.lit(None).cast(t).alias(c) for c, t in BUNDLE_COLUMNS],
        ).where(F.lit(False))
    rows = reports_by_day(stats_by_day(rooms, students, days))
    return sections.join(rows, ["as_of", "report"], "inner").select(
        "run_id", F.col("section").cast("int").alias("section"), "report", *[c for c, _ in BUNDLE_COLUMNS]
    ).select(*columns)
