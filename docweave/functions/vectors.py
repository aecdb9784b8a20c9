"""Vector checks and math.

Checks are built-in expressions (cheap, exact, usable in filters). The bulk
math, normalizing and scoring, runs on Arrow batches with NumPy, which is
vectorized where Spark's array lambdas are interpreted per element.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from docweave.functions.text import col_of

# Width of the embeddings the corpus is stored with.
EMBEDDING_DIM = 1024
# Vectors of a batch that are turned into doubles at once.
BLOCK_ROWS = 1024


def has_nan(vec) -> Column:
    """Some element is NaN; a null element counts as NaN, since no score can
    be computed with it."""
    return F.exists(col_of(vec), lambda x: x.isNull() | F.isnan(x))


def squared_norm(vec) -> Column:
    """Sum of squares in double."""
    return F.aggregate(col_of(vec), F.lit(0.0).cast("double"),
                       lambda acc, x: acc + x.cast("double") * x.cast("double"))


def l2_norm(vec) -> Column:
    return F.sqrt(squared_norm(vec))


def well_formed(vec, dim: int = EMBEDDING_DIM) -> Column:
    """Not null, exactly ``dim`` long, no NaN (a zero vector is well formed)."""
    v = col_of(vec)
    return v.isNotNull() & (F.size(v) == dim) & ~has_nan(v)


def indexable(vec, dim: int = EMBEDDING_DIM) -> Column:
    """Well formed and with a norm above zero."""
    v = col_of(vec)
    return well_formed(v, dim) & F.exists(v, lambda x: x != 0)


def list_matrix(arr: pa.Array, dim: int, dtype=np.float64) -> np.ndarray:
    """Rows of a list array of equal length ``dim`` as an (n, dim) matrix,
    in the array's own type if ``dtype`` is None."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, dim), dtype=dtype)
    values = pc.list_flatten(arr).to_numpy(zero_copy_only=False)
    return values.astype(dtype or values.dtype, copy=False).reshape(n, dim)


def matrix_to_list(mat: np.ndarray, value_type=pa.float32()) -> pa.Array:
    """An (n, d) matrix as an Arrow list array of n rows."""
    n, d = mat.shape
    offsets = pa.array(np.arange(0, (n + 1) * d, d, dtype=np.int64), type=pa.int64())
    values = pa.array(mat.reshape(-1), type=value_type)
    return pa.LargeListArray.from_arrays(offsets, values).cast(pa.list_(value_type))


def in_pieces(function: Callable[[pa.Array], pa.Array], arr: pa.Array) -> pa.Array:
    """The function's results for a whole array, worked out for some rows at a
    time, so that their doubles take little memory."""
    return pa.concat_arrays([function(arr.slice(at, BLOCK_ROWS)) for at in range(0, max(1, len(arr)), BLOCK_ROWS)])


def unit_blocks(batches: Iterable[pa.RecordBatch], dim: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Pieces of the batches, each with its column ``vec`` as unit vectors in double."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(at, BLOCK_ROWS)
            yield rows, unit_rows(list_matrix(rows.column("vec"), dim))


def unit_rows(mat: np.ndarray) -> np.ndarray:
    """Rows divided by their L2 norm (double); zero rows stay zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", mat, mat))
    safe = np.where(norms > 0, norms, 1.0)
    return mat / safe[:, None]


def _unit_float_lists(arr: pa.Array) -> pa.Array:
    """Each list divided by its L2 norm in double, as float; any length."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if len(arr) == 0:
        return pa.array([], type=pa.list_(pa.float32()))
    values = pc.list_flatten(arr).to_numpy(zero_copy_only=False).astype(np.float64)
    parents = pc.list_parent_indices(arr).to_numpy(zero_copy_only=False)
    sq = np.bincount(parents, weights=values * values, minlength=len(arr))
    norms = np.sqrt(sq)
    safe = np.where(norms > 0, norms, 1.0)
    scaled = (values / safe[parents]).astype(np.float32)
    lengths = pc.fill_null(pc.list_value_length(arr), 0).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    out = pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(scaled, type=pa.float32()),
                                        mask=arr.is_null())
    return out.cast(pa.list_(pa.float32()))


@functools.lru_cache(maxsize=None)
def _unit_float_udf():
    @F.arrow_udf("array<float>")
    def unit_float_lists(vec: pa.Array) -> pa.Array:
        return in_pieces(_unit_float_lists, vec)
    return unit_float_lists


def unit_float(vec) -> Column:
    """The vector divided by its L2 norm (double), stored as float; any
    length; a zero vector stays zero."""
    return _unit_float_udf()(col_of(vec))


def cosine_score(a, b) -> Column:
    """Cosine of two vector columns in double, 0 when either norm is 0.

    A built-in expression (interpreted per element), handy in filters and
    small checks; bulk scoring uses the Arrow matrix path of the similarity
    operators instead. Vectors of different lengths give NULL.
    """
    a, b = col_of(a), col_of(b)
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                      F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    norms = l2_norm(a) * l2_norm(b)
    return F.when(F.size(a) != F.size(b), F.lit(None).cast("double")) \
        .when(norms == 0, F.lit(0.0)).otherwise(dot / norms)
