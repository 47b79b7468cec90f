"""Where and when incidents cluster: hot spots on a grid of squares and months,
and incidents that follow others close by.

Both work on the plane of ``x_coordinate`` and ``y_coordinate``, in feet.
Rows meet only within neighbouring cells, never all with all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators import series as S
from blotter.session import materialize

_DAY = 86_400


def located(df: DataFrame) -> DataFrame:
    """Rows whose two coordinates are finite numbers."""
    finite = [F.abs(F.col(c)) < float("inf") for c in ("x_coordinate", "y_coordinate")]  # NaN is larger
    return df.where(finite[0] & finite[1])


def cell(coordinate: str, width: float) -> Column:
    """The column or row of a grid that holds a coordinate."""
    return F.floor(F.col(coordinate) / F.lit(float(width))).cast("bigint")


def _next_to(column: str, row: str) -> Column:
    """The nine cells around and including one, as an array of (grid_col, grid_row, own)."""
    return F.array(*[
        F.struct(F.try_add(column, F.lit(i)).alias("grid_col"), F.try_add(row, F.lit(j)).alias("grid_row"), F.lit(i == j == 0).alias("own"))
        for i in (-1, 0, 1) for j in (-1, 0, 1)
    ])


def hot_spots(timed: DataFrame, width: float, first_year: int, last_year: int) -> DataFrame:
    """Getis-Ord Gi* score of every square with incidents in every month.

    A cell's neighbourhood reaches one square and one month to each side. The
    incidents are first counted to one series of months per square; each series
    then goes to the nine squares around it, so what is shuffled after the count
    grows with the area covered, not with the incidents. Returns grid_col,
    grid_row, month_start, n and z, which is null when all cells are alike.
    """
    months = (last_year - first_year + 1) * 12
    inside = located(timed).where(F.col("yr").between(first_year, last_year))
    placed = inside.select("ts", cell("x_coordinate", width).alias("grid_col"), cell("y_coordinate", width).alias("grid_row"))
    squares = materialize(S.dense_series(placed, ["grid_col", "grid_row"], S.month_index(F.col("ts"), first_year), months))

    counts = squares.select(F.explode("series").alias("n"))
    total, squared, cells = (int(v or 0) for v in counts.agg(F.sum("n"), F.sum((F.col("n") * F.col("n")).cast("decimal(38,0)")), F.count("*")).first())
    mean = total / max(cells, 1)
    variance = (cells * squared - total * total) / max(cells, 1) ** 2  # of whole numbers, so exactly 0 when all are alike

    shared = squares.select("series", F.inline(_next_to("grid_col", "grid_row")))
    around = shared.groupBy("grid_col", "grid_row").agg(
        F.max(F.when(F.col("own"), F.col("series"))).alias("series"), F.collect_list("series").alias("near"))  # nine at most
    zeros = F.array_repeat(F.lit(0).cast("bigint"), months)
    summed = around.where("series is not null").select(
        "grid_col", "grid_row", "series", F.size("near").alias("squares"),
        F.aggregate("near", zeros, lambda a, b: F.zip_with(a, b, lambda x, y: x + y)).alias("near"))

    def month(n: Column, i: Column) -> Column:
        before, after = F.when(i > 0, F.get("near", i - 1)), F.get("near", i + 1)
        known = 1 + before.isNotNull().cast("int") + after.isNotNull().cast("int")
        inside = F.coalesce(before, F.lit(0)) + F.get("near", i) + F.coalesce(after, F.lit(0))
        return F.struct(i.alias("month"), n.alias("n"), inside.alias("s"), (F.col("squares") * known).cast("double").alias("w"))

    long = S.spread(summed).select("grid_col", "grid_row", F.inline(F.transform("series", month)))
    spread = F.sqrt(F.lit(variance) * (F.lit(float(cells)) * F.col("w") - F.col("w") * F.col("w")) / F.lit(float(max(cells - 1, 1))))
    return long.select(
        "grid_col", "grid_row", F.add_months(F.make_date(F.lit(first_year), F.lit(1), F.lit(1)), F.col("month")).alias("month_start"), "n",
        F.try_divide(F.col("s") - F.lit(mean) * F.col("w"), F.when(spread > 0, spread)).alias("z"))


def near_repeats(timed: DataFrame, feet: float, days: int, per_task: int = 20_000) -> DataFrame:
    """For each incident, how many others happened shortly before it and close by.

    Incidents count that are earlier by at most ``days`` times 24 hours and at
    most ``feet`` away. Those at one place and second are one point with a
    number, however many they are. A point meets only the points of cells next
    to its own in space and of its own and the previous span of ``days``. The
    points of a cell that has more than ``per_task`` are dealt out to several
    tasks, each of which gets the points around it. Returns incident_id,
    occurred, near_before and previous_at, the latest of the incidents counted.
    """
    incidents = located(timed).select("incident_id", "ts", F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y"))
    second = F.datediff(F.to_date("ts"), F.lit("1970-01-01").cast("date")).cast("bigint") * _DAY + F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")
    points = materialize(
        incidents.groupBy("x", "y", "ts").agg(F.count("*").alias("n"))
        .select("*", second.cast("bigint").alias("second"), cell("x", feet).alias("grid_col"), cell("y", feet).alias("grid_row"))
        .withColumn("span", F.floor(F.col("second") / (days * _DAY))))

    place = ["grid_col", "grid_row", "span"]
    crowded = materialize(points.groupBy(*place).agg(F.ceil(F.count("*") / per_task).cast("int").alias("tasks")).where("tasks > 1"))
    tasks = F.coalesce("tasks", F.lit(1))
    asked = points.join(crowded, place, "left").select(*place, "x", "y", "ts", "second", F.pmod(F.xxhash64("x", "y", "ts"), tasks).cast("int").alias("task"))
    reaching = points.select(
        F.col("x").alias("other_x"), F.col("y").alias("other_y"), F.col("ts").alias("other_ts"), F.col("second").alias("other_second"), "n",
        F.explode(F.array(F.col("span"), F.col("span") + 1)).alias("span"), _next_to("grid_col", "grid_row").alias("cells"))
    others = reaching.select("other_x", "other_y", "other_ts", "other_second", "n", "span", F.inline("cells")).drop("own")
    others = others.join(crowded, place, "left").withColumn("task", F.explode(F.sequence(F.lit(0), tasks - 1))).drop("tasks")

    east, north = F.col("x") - F.col("other_x"), F.col("y") - F.col("other_y")
    earlier = F.col("second") - F.col("other_second")
    near = (earlier > 0) & (earlier <= days * _DAY) & (east * east + north * north <= float(feet) ** 2)
    found = asked.join(others, [*place, "task"]).where(near).groupBy("x", "y", "ts").agg(F.sum("n").alias("near_before"), F.max("other_ts").alias("previous_at"))
    return incidents.join(found, ["x", "y", "ts"], "left").select(
        "incident_id", F.col("ts").alias("occurred"), F.coalesce("near_before", F.lit(0)).alias("near_before"), "previous_at")
