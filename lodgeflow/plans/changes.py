"""What every load run changed in the four reports.

A room's figures change only in the runs that store it or bring it students. These
steps are put in order room by room, each with the figures before it, which is all
that the reports listing every room need.

The two ranked reports need the best rooms of every run. A room's average age and
age difference are kept as spans of runs in which they hold. Runs are numbered and
grouped into blocks of 1, 2, 4, ... runs. A span is cut into the few blocks that
it covers whole, each block keeps its best rooms, and a run looks only into the
blocks around it. No run has to look at every room.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.ages import DEFAULT_AS_OF, round_half_up
from lodgeflow.functions.text import format_count
from lodgeflow.operators.numbering import number_within
from lodgeflow.plans.reports import LOWEST_AVERAGE_K, WIDEST_RANGE_K, AsOf, finish_stats, student_summary
from lodgeflow.schema import BUNDLE_COLUMNS
from lodgeflow.session import materialize

FIGURES = [(name, dtype) for name, dtype in BUNDLE_COLUMNS if name not in ("room_id", "room_name")]


def room_steps(rooms: DataFrame, students: DataFrame, runs: DataFrame, end: int, as_of: AsOf) -> DataFrame:
    """Each room's figures from the run ``since`` on, and ``before``, the figures until then.

    ``rooms`` and ``students`` carry their ``load_batch`` (NULL: from before the
    first run, number 0), ``runs(load_batch, run)`` numbers the runs up to ``end - 1``.
    Where the average age or the age difference takes a new value, ``average_until``
    or ``difference_until`` is the run in which that value ends.
    """
    figures = ("n", "age_sum", "min_age", "max_age", "female", "male")
    merge = {"min_age": F.min, "max_age": F.max}
    summary = student_summary(students, as_of, ("load_batch",))
    empty = rooms.select("load_batch", F.col("id").cast("int").alias("room"))  # being stored is a step, too
    summary = summary.unionByName(empty, allowMissingColumns=True).join(runs, "load_batch", "left").drop("load_batch")
    stored = rooms.join(runs, "load_batch", "left").select(
        F.col("id").cast("int").alias("room_id"), F.col("name").alias("room_name"), F.coalesce("run", F.lit(0)).alias("stored")
    )
    # from here on all steps of a room stay together
    since = F.greatest("stored", F.coalesce("run", F.lit(0))).alias("since")
    steps = stored.join(summary, F.col("room_id") == F.col("room")).select("room_id", "room_name", since, *figures)
    steps = steps.groupBy("room_id", "room_name", "since").agg(*(merge.get(c, F.sum)(c).alias(c) for c in figures))
    in_order = Window.partitionBy("room_id").orderBy("since")  # a row per run that changed the room
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = steps.select("room_id", "room_name", "since", *(merge.get(c, F.sum)(c).over(so_far).alias(c) for c in figures))
    steps = finish_stats(steps, ("since",)).select(
        "room_id", "room_name", "since", "number_of_students", "female", "male",
        round_half_up(F.col("mean_age")).alias("average"), (F.col("max_age") - F.col("min_age")).alias("difference"),
    )
    before = F.struct("number_of_students", "female", "male", "average", "difference")
    steps = steps.withColumn("before", F.lag(before).over(in_order))
    later = Window.partitionBy("room_id").orderBy(F.desc("since")).rowsBetween(Window.unboundedPreceding, -1)
    for c in ("average", "difference"):
        is_new = F.col("before").isNull() | ~F.col(c).eqNullSafe(F.col(f"before.{c}"))
        steps = steps.withColumn("new_in", F.when(is_new, F.col("since")))
        ends = F.coalesce(F.last("new_in", ignorenulls=True).over(later), F.lit(end))
        steps = steps.withColumn(f"{c}_until", F.when(F.col("new_in").isNotNull(), ends)).drop("new_in")
    return materialize(steps.withColumn("before", F.col("before").dropFields("average", "difference")), "room-steps")


def blocks(since: Column, until: Column, levels: int) -> Column:
    """The blocks, as (level, number), that together make up the runs ``[since, until)``."""

    def at(level: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1).cast("long"), level)
        low = F.floor((since + size - 1) / size).cast("long")
        high = F.floor(until / size).cast("long")
        odd = F.when((low < high) & (low % 2 == 1), low), F.when((low < high) & (high % 2 == 1), high - 1)
        return F.transform(F.filter(F.array(*odd), lambda n: n.isNotNull()), lambda n: F.struct(level.alias("level"), n.alias("block")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), at))


def best_by_run(spans: DataFrame, k: int, end: int) -> DataFrame:
    """The ``k`` rooms with the lowest ``score`` in every run before ``end``: ``run, room_id, room_name, score``.

    ``spans`` holds ``room_id, room_name, score`` and the runs ``[since, until)`` in which a score holds.
    """
    levels = end.bit_length()
    order = ["score", "room_id"]
    cut = spans.select("room_id", "room_name", "score", F.inline(blocks(F.col("since"), F.col("until"), levels)))
    place = F.row_number().over(Window.partitionBy("level", "block").orderBy(*order))
    best = cut.withColumn("place", place).where(F.col("place") <= k).drop("place")
    runs = spans.sparkSession.range(end).select(
        F.col("id").alias("run"), F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")
    )
    runs = runs.withColumn("block", F.call_function("shiftright", F.col("run"), F.col("level")))
    place = F.row_number().over(Window.partitionBy("run").orderBy(*order))
    found = runs.join(best, ["level", "block"]).withColumn("place", place).where(F.col("place") <= k)
    return found.select("run", "room_id", "room_name", "score")


def report_row(**values: Column) -> Column:
    """A report's row as a struct of all reports' figures, NULL where it has none."""
    return F.struct(*(values.get(c, F.lit(None)).cast(dtype).alias(c) for c, dtype in FIGURES))


def listed_changes(steps: DataFrame) -> DataFrame:
    """The ``old`` and ``new`` row of each step in the two reports that list rooms whatever the others are like."""

    def both_sexes(at: str) -> Column:
        female, male = F.col(f"{at}female"), F.col(f"{at}male")
        row = report_row(
            number_of_students=F.col(f"{at}number_of_students"),
            female_students_number=format_count(female), male_students_number=format_count(male),
        )
        return F.when((female > 0) & (male > 0), row)

    def students(at: str) -> Column:
        count = F.col(f"{at}number_of_students")
        return F.when(count.isNotNull(), report_row(number_of_students=count))

    rows = {"by_students": students, "that_have_both_sex_students": both_sexes}
    parts = [
        steps.where("since > 0").select(
            F.col("since").alias("run"), F.lit(report).alias("report"), "room_id", "room_name", row("before.").alias("old"), row("").alias("new")
        )
        for report, row in rows.items()
    ]
    return parts[0].unionByName(parts[1])


def ranked_changes(steps: DataFrame, end: int) -> DataFrame:
    """The ``old`` and ``new`` row of each room that enters, leaves or changes in a ranked report."""

    def spans(figure: str, score: Column) -> DataFrame:
        held = steps.where(F.col(f"{figure}_until").isNotNull())
        return held.select("room_id", "room_name", "since", F.col(f"{figure}_until").alias("until"), score.alias("score"))

    youngest = best_by_run(spans("average", F.col("average")).where("score is not null"), LOWEST_AVERAGE_K, end)
    # rooms without students come last
    widest = best_by_run(spans("difference", F.coalesce(-F.col("difference"), F.lit(1))), WIDEST_RANGE_K, end)
    youngest = youngest.select(
        "run", F.lit("by_minimal_average_age").alias("report"), "room_id", "room_name", report_row(average_age=F.col("score")).alias("row")
    )
    widest = widest.select(
        "run", F.lit("by_age_difference").alias("report"), "room_id", "room_name",
        report_row(age_difference=F.when(F.col("score") <= 0, -F.col("score"))).alias("row"),
    )
    held = materialize(youngest.unionByName(widest), "ranked-rooms")
    keys = ["run", "report", "room_id"]
    new = held.where("run > 0").select(*keys, F.col("room_name").alias("name"), F.col("row").alias("new"))
    old = held.where(F.col("run") < end - 1).select(F.col("run") + 1, "report", "room_id", "room_name", F.col("row").alias("old"))
    return new.join(old.toDF(*keys, "room_name", "old"), keys, "full").select(
        *keys, F.coalesce("name", "room_name").alias("room_name"), "old", "new"
    )


def report_changes(rooms: DataFrame, students: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per run, report and room whether the report's row was added, removed or changed, and its new values.

    ``rooms`` and ``students`` are the stored tables with the run that stored each
    row (``load_batch``, NULL for rows from before). Rows of a report that only
    change places are not listed. Removed rows have no values.
    """
    batches = rooms.select("load_batch").unionByName(students.select("load_batch")).where("load_batch is not null").distinct()
    runs = materialize(number_within(batches, F.lit(0), ["load_batch"], "run"), "runs")
    end = runs.count() + 1
    steps = room_steps(rooms, students, runs, end, as_of)
    both = listed_changes(steps).unionByName(ranked_changes(steps, end)).where("not (new <=> old)")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.join(runs, "run").select(
        F.col("load_batch").alias("batch_id"), "report", "room_id", change.alias("change"), "room_name",
        *(f"new.{c}" for c, _ in FIGURES),
    )
