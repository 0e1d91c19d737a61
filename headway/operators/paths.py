"""How far positions lie from a path: the chain of straight lines through a shape's points.

Distances are taken on a plane around the position, where a degree of longitude is as long as the position's
latitude makes it.  Lines are listed in the cells of a grid that they cross or touch from a neighbouring cell,
so a position is compared only with the lines listed in its own cell.  What it finds there within a cell's width
is the nearest line of the whole path; only positions further away are compared with all of the path's lines.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway import storage
from headway.functions.once import evaluated_once, with_value

METRES_PER_DEGREE = 111_195.0
CELL = 0.005  # degrees
MICROMETRE = 1e-6
MILLIMETRE = 1e-3


def path_lines(shapes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(shape_id, lat, lng, to_lat, to_lng): lines between consecutive points, and the last point as a line to itself.

    Points with a null coordinate are skipped, so their neighbours are joined.  Columns to ``keep`` are those of a line's first point.
    """
    points = shapes.filter(F.col("shape_pt_lat").isNotNull() & F.col("shape_pt_lon").isNotNull())
    along = Window.partitionBy("shape_id").orderBy("shape_pt_sequence")
    after = F.lead(F.struct("shape_pt_lat", "shape_pt_lon")).over(along)
    return points.select(
        "shape_id", *keep, F.col("shape_pt_lat").alias("lat"), F.col("shape_pt_lon").alias("lng"), after.alias("to")
    ).select(
        "shape_id", *keep, "lat", "lng", F.coalesce("to.shape_pt_lat", "lat").alias("to_lat"), F.coalesce("to.shape_pt_lon", "lng").alias("to_lng")
    )


def _cell(degrees: Column, cell: float) -> Column:
    return F.floor(degrees / cell).cast("long")


def _cell_number(cell_lat: Column, cell_lng: Column) -> Column:
    """One number for both axes, as a map finds numbers with less work than pairs."""
    return F.shiftleft(cell_lat, 32) + cell_lng


def _paths(lines: DataFrame, cell: float) -> DataFrame:
    """(shape_id, path, cells): all lines of a path in one array, and :func:`lines_by_cell` in a map by the cell's number.

    As a path has its cells with it, positions are dealt out by path only, not by cell too.  ``reach_m`` is the length
    that a line has at most, whatever the latitude of the plane it is measured on.
    """
    reach = F.hypot(F.col("to_lng") - F.col("lng"), F.col("to_lat") - F.col("lat")) * METRES_PER_DEGREE
    # A line to a place that is no number is never the nearest, so nor may its start count as a place on the path.
    start = F.when(F.isnan("reach_m"), F.lit(float("nan"))).otherwise(F.col("lat"))
    line = F.struct(*[c for c in lines.columns if c != "shape_id"], "reach_m")
    measured = lines.withColumn("reach_m", reach).withColumn("lat", start)
    paths = storage.materialize(measured.groupBy("shape_id").agg(F.collect_list(line).alias("path")))
    entry = F.struct(_cell_number(F.col("cell_lat"), F.col("cell_lng")), "listed")
    cells = lines_by_cell(paths, cell).groupBy("shape_id").agg(F.map_from_entries(F.collect_list(entry)).alias("cells"))
    return storage.materialize(paths.join(cells, "shape_id"))


def lines_by_cell(paths: DataFrame, cell: float = CELL) -> DataFrame:
    """(shape_id, cell_lat, cell_lng, listed): which lines of a path come within a cell's width of a cell, by their place in the array.

    A long line is followed in steps of a cell, so the cells it is listed in grow with its length alone.
    """
    lines = paths.select("shape_id", F.posexplode("path").alias("number", "line")).select("shape_id", "number", "line.*")
    steps = F.ceil(F.greatest(F.abs(F.col("to_lat") - F.col("lat")), F.abs(F.col("to_lng") - F.col("lng"))) / cell)
    steps = F.greatest(steps.cast("int"), F.lit(1))
    step = lines.withColumn("_n", steps).withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))

    def around(start: str, end: str) -> Column:
        """Cells along one axis, from one before the step to one after it."""
        span = F.col(end) - F.col(start)
        a, b = F.col(start) + span * F.col("_k") / F.col("_n"), F.col(start) + span * (F.col("_k") + 1) / F.col("_n")
        return F.sequence(_cell(F.least(a, b), cell) - 1, _cell(F.greatest(a, b), cell) + 1)

    rows = step.withColumn("cell_lat", F.explode(around("lat", "to_lat"))).withColumn("cell_lng", F.explode(around("lng", "to_lng")))
    return rows.groupBy("shape_id", "cell_lat", "cell_lng").agg(F.collect_set("number").alias("listed"))


def places_on_lines(lines: Column, latitude: Column, longitude: Column, east: Column) -> Column:
    """For each of an array of lines: ``metres`` from a position to its nearest place, that place ``at`` (0 start, 1 end), and ``number``, the line's place in the array.

    ``east`` is the length of a degree of longitude in metres.  Each step is an array of its own, so that no value is computed twice.
    """
    seen = F.transform(lines, lambda line: F.struct(
        ((line["lng"] - longitude) * east).alias("x"), ((line["lat"] - latitude) * METRES_PER_DEGREE).alias("y"),
        ((line["to_lng"] - line["lng"]) * east).alias("dx"), ((line["to_lat"] - line["lat"]) * METRES_PER_DEGREE).alias("dy"),
    ))

    def foot(s: Column) -> Column:
        """Where along the line the position's foot falls, held between its ends."""
        length2 = s["dx"] * s["dx"] + s["dy"] * s["dy"]
        along = -(s["x"] * s["dx"] + s["y"] * s["dy"]) / length2
        return F.when(length2 > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))).otherwise(0.0)

    feet = F.transform(seen, lambda s: F.struct(*[s[c].alias(c) for c in ("x", "y", "dx", "dy")], foot(s).alias("at")))
    return F.transform(feet, lambda f, i: F.struct(
        F.hypot(f["x"] + f["at"] * f["dx"], f["y"] + f["at"] * f["dy"]).alias("metres"), f["at"].alias("at"), i.alias("number")
    ))


def lines_in_question(lines: Column, latitude: Column, longitude: Column, east: Column) -> Column:
    """Those of an array of lines that may be the nearest to a position; most others are told by their start alone.

    The nearest place is no further away than the nearest start.  A line comes no closer than its start by more than its length.
    """
    starts = F.transform(lines, lambda line: F.hypot((line["lng"] - longitude) * east, (line["lat"] - latitude) * METRES_PER_DEGREE))
    return with_value(starts, lambda metres: with_value(F.array_min(metres) + MILLIMETRE, lambda most: F.filter(
        lines, lambda line, i: F.get(metres, i) - line["reach_m"] <= most
    )))


def _east(latitude: Column) -> Column:
    return F.lit(METRES_PER_DEGREE) * F.cos(F.radians(latitude))


def _nearest(located: DataFrame, paths: DataFrame, place: Callable[[Column, Column], Column], metres: Callable[[Column], Column], east: Column, cell: float) -> DataFrame:
    """Positions that have a path, with ``place``: the least one over the lines of their path.

    ``place`` makes the value to compare of an entry of :func:`places_on_lines` and its line, and ``metres`` takes the distance from it.
    A position stays one row throughout: it meets its path as an array, so nothing has to be grouped or sorted by position.
    """
    def least(lines: Column) -> Column:
        def of_nearest(found: Column) -> Column:
            near = F.filter(found["places"], lambda p: p["metres"] <= found["metres"] + 2 * MICROMETRE)
            return F.array_min(F.transform(near, lambda p: place(p, F.get(lines, p["number"]))))

        places = places_on_lines(lines, F.col("latitude"), F.col("longitude"), F.col("_east"))
        nearest = with_value(places, lambda ps: F.struct(ps.alias("places"), F.array_min(F.transform(ps, lambda p: p["metres"])).alias("metres")))
        return with_value(nearest, of_nearest)

    own = _cell_number(_cell(F.col("latitude"), cell), _cell(F.col("longitude"), cell))
    met = located.join(paths, "shape_id").select(
        *located.columns, "path", F.element_at("cells", own).alias("listed"), evaluated_once(east).alias("_east")
    )
    lines = met.select(*located.columns, "path", "_east", evaluated_once(F.transform("listed", lambda i: F.get("path", i))).alias("_lines"))
    near = lines.select(*located.columns, "path", "_east", evaluated_once(least(F.col("_lines"))).alias("_near"))
    # A line that isn't listed in the position's cell lies at least a cell away along one of the axes.
    nearest = F.when(metres(F.col("_near")) <= F.lit(cell) * F.col("_east"), F.col("_near")).otherwise(with_value(
        lines_in_question(F.col("path"), F.col("latitude"), F.col("longitude"), F.col("_east")), least
    ))
    return near.select(*located.columns, evaluated_once(nearest).alias("place"))


def _located(positions: DataFrame) -> DataFrame:
    return positions.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def path_deviation(positions: DataFrame, shapes: DataFrame, cell: float = CELL) -> DataFrame:
    """Positions (shape_id, latitude, longitude, ...) with ``distance_m`` to the path of their shape.

    Positions without coordinates or without a path are left out.
    """
    east = _east(F.col("latitude"))
    found = _nearest(_located(positions), _paths(path_lines(shapes), cell), lambda p, line: p["metres"], lambda metres: metres, east, cell)
    return found.withColumnRenamed("place", "distance_m")


def measured_paths(shapes: DataFrame, cell: float = CELL) -> DataFrame:
    """(shape_id, path, cells): the :func:`path_lines` of each path with ``east``, ``length_m`` and ``start_m``, the length of the path before the line.

    The whole path is measured on one plane, where a degree of longitude is as long as at the path's first point.
    """
    along = Window.partitionBy("shape_id").orderBy("shape_pt_sequence")
    lines = path_lines(shapes, ["shape_pt_sequence"]).withColumn("east", _east(F.first("lat").over(along)))
    length = F.hypot((F.col("to_lng") - F.col("lng")) * F.col("east"), (F.col("to_lat") - F.col("lat")) * METRES_PER_DEGREE)
    before = F.sum("length_m").over(along.rowsBetween(Window.unboundedPreceding, -1))
    return _paths(lines.withColumn("length_m", length).withColumn("start_m", F.coalesce(before, F.lit(0.0))).drop("shape_pt_sequence"), cell)


def path_progress(positions: DataFrame, paths: DataFrame, cell: float = CELL) -> DataFrame:
    """Positions (shape_id, latitude, longitude, ...) with ``progress_m``: how far along its path the place nearest to each lies.

    ``paths`` are :func:`measured_paths` with the same ``cell``.  Of several places equally near (to a micrometre), as on
    a path that comes back the same way, the first counts.  Positions without coordinates or without a path are left out.
    """
    def place(p: Column, line: Column) -> Column:
        progress = line["start_m"] + p["at"] * line["length_m"]
        return F.struct(F.round(p["metres"], 6).alias("metres"), F.round(progress, 6).alias("progress_m"))

    found = _nearest(_located(positions), paths, place, lambda p: p["metres"], F.get("path", F.lit(0))["east"], cell)
    return found.select(*positions.columns, F.col("place.progress_m").alias("progress_m"))
