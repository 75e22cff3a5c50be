"""Distributed linear algebra for the equations of an absorbing Markov chain.

The unknowns are hash partitioned into blocks of bounded size. Dense operations on a block run in one task,
cross-block operations are joins, and only a few scalars per iteration are collected to the driver.
"""

import io
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.operators.joins import broadcast_if_small, lookup_join
from clickmill.runtime import materialize

TOLERANCE = 1e-13

_TILES_PER_BLOCK = 2


def solve(entries: DataFrame, rhs: DataFrame, block_size: int) -> DataFrame:
    """Solve A x = b for x (row, value), given A as `entries` (row, col, entry) and b as `rhs` (row, value).

    Uses GMRES with a block Jacobi preconditioner: diagonal blocks are solved exactly, and the iteration handles only
    cross-block entries. There is no iteration limit. Reaching the tolerance takes at most one iteration per unknown
    in theory, and tens of iterations in practice. A slowly absorbing cycle adds about one iteration per state.
    """
    assignments, entries = _assign_blocks(entries, block_size)
    within_block = entries.where("block = col_block")
    cross_block = entries.where("block <> col_block")

    def solve_blocks(vectors: DataFrame) -> DataFrame:
        by_block = vectors.groupBy("block").cogroup(
            within_block.select("block", "slot", "col_slot", "entry").groupBy("block")
        )
        return materialize(
            by_block.applyInArrow(_solve_block, vectors.schema.toNullable())
        )

    # Each row holds its components of the current orthonormal `basis` and of the next candidate vector, `value`.
    initial = (
        assignments.join(rhs, "row", "left")
        .fillna(0.0, "value")
        .withColumn("basis", F.array().cast("array<double>"))
    )
    vectors, value = solve_blocks(initial), F.col("value")
    _, norm = _project(vectors, value)
    least_squares = _LeastSquares(norm)
    while least_squares.residual > TOLERANCE:
        vectors = vectors.withColumn(
            "basis", F.array_append("basis", value / norm)
        ).drop("value")
        last_vector = vectors.selectExpr("row AS col", "element_at(basis, -1) AS value")
        product = (
            cross_block.join(broadcast_if_small(last_vector), "col")
            .groupBy("row")
            .agg(F.expr("sum(entry * value) AS value"))
        )
        vectors, value = solve_blocks(
            vectors.join(product, "row", "left").fillna(0.0, "value")
        ), F.col("value")
        # Apply Gram-Schmidt twice to keep the basis orthogonal in floating point.
        projections, _ = _project(vectors, value)
        corrections, norm = _project(vectors, value - _linear_combination(projections))
        value = (
            value - _linear_combination(projections) - _linear_combination(corrections)
        )
        least_squares.extend(projections + corrections, norm)
    return vectors.select(
        "row", _linear_combination(least_squares.coefficients()).alias("value")
    )


def inverse_entries(entries: DataFrame, block_size: int) -> DataFrame:
    """Compute the `inverse` of A at the transposed position (col, row) of each of its `entries` (row, col, entry).

    Uses Gauss-Jordan elimination on dense tiles, one pivot block at a time. Space is quadratic and time is cubic
    in the number of unknowns, so reduce the system first.
    """
    _, entries = _assign_blocks(entries, math.ceil(block_size / _TILES_PER_BLOCK))
    by_tile = entries.groupBy("block", "col_block")
    tiles = materialize(
        by_tile.applyInPandas(_make_tile, "block int, col_block int, tile binary")
    )
    invert = _make_tile_udf(_invert)
    multiply = _make_tile_udf(np.matmul)
    update = _make_tile_udf(
        lambda tile, left, right: (0 if tile is None else tile) - left @ right
    )
    for (pivot,) in sorted(tiles.select("block").distinct().collect()):
        in_row = F.col("block") == pivot
        in_column = F.col("col_block") == pivot
        pivot_inv = materialize(
            tiles.where(in_row & in_column).withColumn("tile", invert("tile"))
        )
        scaled = tiles.where(in_row & ~in_column).join(
            F.broadcast(pivot_inv.selectExpr("block", "tile AS by")), "block"
        )
        pivot_row = materialize(
            pivot_inv.union(scaled.select("block", "col_block", multiply("by", "tile")))
        )

        pivot_column = tiles.where(in_column & ~in_row).selectExpr(
            "block", "tile AS left"
        )
        factors = _replicate_tiles(
            pivot_column, pivot_row.selectExpr("col_block", "tile AS right")
        )
        non_pivot = tiles.where(~in_row & ~in_column).join(
            factors, ["block", "col_block"], "full"
        )
        updated = non_pivot.select(
            "block", "col_block", F.coalesce(update("tile", "left", "right"), "tile")
        )
        tiles = materialize(pivot_row.union(updated))
    transposed = tiles.toDF("col_block", "block", "tile").groupBy("block", "col_block")
    return by_tile.cogroup(transposed).applyInPandas(
        _read_tile, "row string, col string, inverse double"
    )


def _replicate_tiles(pivot_column: DataFrame, pivot_row: DataFrame) -> DataFrame:
    """Replicate pivot column tiles along rows and pivot row tiles along columns, then join them by position."""
    blocks, col_blocks = (
        side.agg(F.collect_list(side.columns[0])).scalar()
        for side in (pivot_column, pivot_row)
    )
    return pivot_column.withColumn("col_block", F.explode(col_blocks)).join(
        pivot_row.withColumn("block", F.explode(blocks)).hint("merge"),
        ["block", "col_block"],
    )


def _assign_blocks(entries: DataFrame, block_size: int) -> tuple[DataFrame, DataFrame]:
    """Return each unknown's `block`, `slot` index and block `size`, and the entries joined to these on row and col."""
    unknowns = entries.where("row = col").select("row")
    hashed = unknowns.withColumn(
        "block",
        F.pmod(F.hash("row"), F.lit(math.ceil(unknowns.count() / block_size) or 1)),
    )
    window = Window.partitionBy("block")
    assignments = materialize(
        hashed.withColumns(
            {
                "slot": F.row_number().over(window.orderBy("row")) - 1,
                "size": F.count("*").over(window),
            }
        )
    )
    col_assignments = assignments.toDF("col", "col_block", "col_slot", "col_size")
    return assignments, materialize(
        lookup_join(
            lookup_join(entries, assignments, ["row"]), col_assignments, ["col"]
        )
    )


def _linear_combination(coefficients: np.ndarray) -> Column:
    """Compute each row's component of a linear combination of the basis vectors."""
    terms = F.zip_with(
        "basis",
        F.lit(coefficients.tolist()).cast("array<double>"),
        lambda x, coeff: x * coeff,
    )
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)


def _project(vectors: DataFrame, value: Column) -> tuple[np.ndarray, float]:
    """Return a vector's dot products with the basis, and the norm of its component orthogonal to the basis."""
    exploded = vectors.withColumn("value", value).select(
        "value", F.posexplode(F.array_append("basis", F.col("value")))
    )
    *dot_products, squared_norm = (
        total
        for _, total in sorted(
            exploded.groupBy("pos").agg(F.expr("sum(value * col)")).collect()
            or [(0, 0)]
        )
    )
    return np.array(dot_products), math.sqrt(
        max(squared_norm - sum(product**2 for product in dot_products), 0)
    )


class _LeastSquares:
    """The GMRES least-squares subproblem, kept triangular by Givens rotations. Its `residual` is relative."""

    def __init__(self, length: float):
        self._target = [length]
        self._columns = []
        self._rotations = []
        self.residual = float(length > 0)

    def extend(self, dot_products: np.ndarray, length: float) -> None:
        """Append a Hessenberg column. The arguments cover the cross-block term; the identity term is added here."""
        column = np.append(dot_products, length)
        column[-2] += 1
        for i, rotation in enumerate(self._rotations):
            column[i : i + 2] = rotation @ column[i : i + 2]
        cosine, sine = column[-2:] / (diagonal := np.hypot(*column[-2:]))
        self._rotations.append(np.array([[cosine, sine], [-sine, cosine]]))
        self._columns.append(np.append(column[:-2], diagonal))
        self._target[-1:] = [cosine * self._target[-1], -sine * self._target[-1]]
        self.residual *= abs(sine)

    def coefficients(self) -> np.ndarray:
        """Compute the basis coefficients that minimize the residual, using back substitution."""
        solution = np.array(self._target[:-1])
        for i, column in reversed(list(enumerate(self._columns))):
            solution[i] /= column[-1]
            solution[:i] -= solution[i] * column[:-1]
        return solution


def _invert(matrix: np.ndarray) -> np.ndarray:
    """Invert a matrix blockwise. A chain's matrix needs no pivoting, which keeps every zero of the inverse exact."""
    if (half := len(matrix) // 2) == 0:
        return 1 / matrix
    upper_inv = _invert(matrix[:half, :half])
    right = upper_inv @ matrix[:half, half:]
    left = matrix[half:, :half] @ upper_inv
    schur_inv = _invert(matrix[half:, half:] - matrix[half:, :half] @ right)
    cross_term = right @ schur_inv
    return np.block(
        [[upper_inv + cross_term @ left, -cross_term], [-schur_inv @ left, schur_inv]]
    )


def _solve_block(vectors: pa.Table, entries: pa.Table) -> pa.Table:
    vectors, matrix = vectors.sort_by("slot"), np.zeros((len(vectors), len(vectors)))
    matrix[entries["slot"].to_numpy(), entries["col_slot"].to_numpy()] = entries[
        "entry"
    ].to_numpy()
    rhs = vectors["value"].to_numpy()
    solution = _invert(matrix) @ rhs if rhs.any() else rhs
    return vectors.set_column(
        vectors.column_names.index("value"), "value", pa.array(solution)
    )


def _serialize_tile(tile: np.ndarray) -> bytes:
    np.save(buffer := io.BytesIO(), tile)
    return buffer.getvalue()


def _deserialize_tile(packed: bytes | None) -> np.ndarray | None:
    return packed and np.load(io.BytesIO(packed))


def _make_tile(key: tuple, entries: pd.DataFrame) -> pd.DataFrame:
    tile = np.zeros((entries["size"][0], entries["col_size"][0]))
    tile[entries["slot"], entries["col_slot"]] = entries["entry"]
    return pd.DataFrame([(*key, _serialize_tile(tile))])


def _read_tile(entries: pd.DataFrame, tiles: pd.DataFrame) -> pd.DataFrame:
    values = (
        _deserialize_tile(tiles["tile"][0])[entries["col_slot"], entries["slot"]]
        if len(tiles)
        else 0.0
    )
    return entries[["row", "col"]].assign(inverse=values)


def _make_tile_udf(func: Callable[..., np.ndarray]) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF over serialized tiles. The UDF returns null if its last argument is null."""

    def apply(*packed: bytes | None) -> bytes | None:
        return packed[-1] and _serialize_tile(func(*map(_deserialize_tile, packed)))

    return F.arrow_udf(
        lambda *tiles: pa.array(
            map(apply, *(arr.to_pylist() for arr in tiles)), pa.binary()
        ),
        "binary",
    )
