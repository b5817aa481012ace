"""Single-linkage clustering of rows that are within a tolerance of each other on two measures.

Row pairs are never enumerated. The two measures are bucketed into a grid whose cell size equals the
tolerances, so all rows in a cell are linked and other links can only reach adjacent cells. A single
sorted sweep finds the linked neighbors, and the clusters are the connected components of the cells.
"""

from collections.abc import Callable, Sequence
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.functions.exact import DECIMAL
from pulsemart.operators.joins import (
    estimate_size_bytes,
    skew_aware_join,
    get_shuffle_partitions,
)
from pulsemart.sources.workspace import materialize

# Four of a cell's eight neighbors. Links are symmetric, so the other four are redundant.
_NEIGHBOR_DIRECTIONS = ((1, 0), (0, 1), (1, 1), (1, -1))

# Most grids are tiny, so they are sent to the pandas UDF in buckets of about this on-disk size.
_BUCKET_BYTES = 4 * 1024 * 1024


def cluster_by_proximity(
    df: DataFrame,
    id_col: str,
    equal: Sequence[str],
    x: tuple[str, Decimal],
    y: tuple[str, Decimal],
) -> DataFrame:
    """Return each unique id with its cluster's minimum id (``group_id``) and size (``group_size``).

    Two rows are linked if they match on the ``equal`` columns and differ, as exact decimals, by at
    most the tolerance in both ``x`` and ``y``. Each is a (column, tolerance) pair with a tolerance
    below 10. A cluster contains all transitively linked rows. None of the columns may be null.

    Each distinct ``equal`` key has its own grid, whose connected components are resolved in a
    single task. The number of cells is bounded by the ranges of x and y divided by the tolerances,
    regardless of the row count.
    """
    cell_cols = [*equal, "_x", "_y"]
    points_df = materialize(
        df.selectExpr(
            id_col, *equal, *_grid_cell_exprs("_x", *x), *_grid_cell_exprs("_y", *y)
        )
    )
    cells_df = materialize(_find_cell_links(points_df, id_col, equal))
    directions_sql = ", ".join(
        f"{bit}, {dx}, {dy}" for bit, (dx, dy) in enumerate(_NEIGHBOR_DIRECTIONS)
    )
    edges_df = (
        cells_df.where("_links <> 0")
        .selectExpr(
            *cell_cols,
            "_links",
            f"stack({len(_NEIGHBOR_DIRECTIONS)}, {directions_sql}) AS (_bit, _dx, _dy)",
        )
        .where("getbit(_links, _bit) = 1")
        .selectExpr(*cell_cols, "_x + _dx AS _to_x", "_y + _dy AS _to_y")
    )
    num_buckets = (
        get_shuffle_partitions(df.sparkSession)
        + estimate_size_bytes(cells_df) // _BUCKET_BYTES
    )
    roots_df = edges_df.groupBy(F.pmod(F.xxhash64(*equal), num_buckets)).applyInPandas(
        _make_component_resolver(cell_cols), edges_df.schema
    )
    cluster_window = Window.partitionBy(
        *equal, F.coalesce("_to_x", "_x"), F.coalesce("_to_y", "_y")
    )
    clusters_df = cells_df.join(roots_df, cell_cols, "left").select(
        *cell_cols,
        F.min("group_id").over(cluster_window).alias("group_id"),
        F.sum("group_size").over(cluster_window).alias("group_size"),
    )
    return skew_aware_join(points_df, materialize(clusters_df), cell_cols).select(
        id_col, "group_id", "group_size"
    )


def _grid_cell_exprs(axis: str, column: str, tolerance: Decimal) -> list[str]:
    """Return SQL expressions for a value's cell index on an axis and its offset within the cell."""
    # Decimal division is slow, so use doubles to find the nearest cell boundary and compare to it.
    numerator, denominator = tolerance.as_integer_ratio()
    nearest_boundary = f"rint({column} * {denominator} / {numerator})"
    cell_index = f"(bigint({nearest_boundary}) - if({column} < {nearest_boundary} * {numerator} / {denominator}, 1, 0))"
    offset = (
        f"cast({column} AS {DECIMAL}) - cast({cell_index} * {tolerance}BD AS {DECIMAL})"
    )
    return [
        f"{cell_index} AS {axis}",
        f"cast({offset} AS decimal(18, 17)) AS {axis}_offset",
    ]


def _find_cell_links(
    points_df: DataFrame, id_col: str, equal: Sequence[str]
) -> DataFrame:
    """Return each non-empty cell as its own cluster, with a bitmask of its linked directions.

    A point is linked to a point in an adjacent cell if that point's in-cell offset is no greater
    than its own, measured in the direction of the neighbor on each axis where the cells differ.
    The points of both cells are therefore sorted along the first axis, and a running minimum along
    the second detects whether such a point exists.
    """
    # Emit each point twice per direction: once for its own cell and once as the neighbor.
    direction_structs = ", ".join(
        f"struct({bit} AS _bit, {dx} AS _dx, {dy} AS _dy, {step} AS _step)"
        for bit, (dx, dy) in enumerate(_NEIGHBOR_DIRECTIONS)
        for step in (0, 1)
    )
    cell_cols = ["_x", "_y", *equal]
    sweep_window = Window.partitionBy(*cell_cols, "_bit").orderBy("_along_x")
    return (
        points_df.groupBy(*cell_cols, "_x_offset", "_y_offset")
        .agg(F.min(id_col).alias("_first"), F.count("*").alias("_size"))
        .selectExpr("*", f"inline(array({direction_structs}))")
        .withColumns(
            {
                "_x": F.expr("_x - _step * _dx"),
                "_y": F.expr("_y - _step * _dy"),
                "_along_x": F.expr("if(_dx = 0, 0BD, _x_offset)"),
                "_along_y": F.expr(
                    "if(_dy = 0, 0BD, if(_dy = 1, _y_offset, -_y_offset))"
                ),
            }
        )
        .withColumn(
            "_nearest",
            F.min(F.expr("if(_step = 1, _along_y, NULL)")).over(sweep_window),
        )
        .where("_step = 0")
        .groupBy(*cell_cols)
        .agg(
            F.expr("min(_first) AS group_id"),
            F.expr("sum(if(_bit = 0, _size, 0)) AS group_size"),
            F.expr("bit_or(if(_nearest <= _along_y, shiftleft(1, _bit), 0)) AS _links"),
        )
    )


def _make_component_resolver(
    cell_cols: list[str],
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build a function that maps each cell in an edge list to the root of its connected component.

    A closure is serialized by value, so executors do not need this package installed.
    """

    def resolve_components(edges: pd.DataFrame) -> pd.DataFrame:
        dst_cells = edges.assign(_x=edges["_to_x"], _y=edges["_to_y"])
        endpoints = pd.concat(
            [edges[cell_cols], dst_cells[cell_cols]], ignore_index=True
        )
        src, dst = (
            endpoints.groupby(cell_cols, sort=False).ngroup().to_numpy().reshape(2, -1)
        )
        cells = endpoints.drop_duplicates()
        root = np.arange(len(cells))
        while (root[src] != root[dst]).any():
            # Union-find: attach each root to its lowest linked root, then compress paths.
            lower, higher = np.sort([root[src], root[dst]], axis=0)
            np.minimum.at(root, higher, lower)
            while (root != root[root]).any():
                root = root[root]
        return cells.assign(
            _to_x=cells["_x"].to_numpy()[root], _to_y=cells["_y"].to_numpy()[root]
        )

    return resolve_components
