"""PCA whitening for embeddings: centre them, project them onto the principal components, and scale to unit variance.

Tasks compute partial sums of the vectors and then of the centred outer products, so at most a d x d matrix is
collected to the driver. Its leading eigenvectors are broadcast, and rows are projected without a shuffle.

A vector is *invalid* if it is null or contains a null or non-finite element: it is excluded from fitting, and its row
is dropped. Vectors are zero-padded or truncated to the length of the longest training vector.
Training vectors are deduplicated by default, but all duplicate rows are still projected. Repeated eigenvalues get
arbitrary orthogonal eigenvectors. Zero-variance directions are dropped, so an empty table or a single vector yields
no components. Other columns pass through regardless of their names; only the output column is overwritten.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    arrow_udf,
    col,
    concat,
    lit,
    size,
)

from shelfstats.llm.eigen import leading_eigenpairs
from shelfstats.operators.key_filter import deduplicate_rows
from shelfstats.workspace import materialize

# A covariance matrix of this size takes 128 MB.
MAX_DIMENSIONS = 4_096
# Components below this fraction of the largest variance would only amplify rounding error.
_MIN_VARIANCE = 1e-11
# A task's partial sum can be as large as its input, so the task count scales with cluster size, not data size.
_TASKS_PER_CORE = 4


class Moments(NamedTuple):
    """The ``count``, per-dimension ``sums`` and population ``covariance`` of a set of vectors."""

    count: int
    sums: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """A fitted model: training ``count`` and ``sums``, and unit-norm ``components`` by descending ``variances``."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def explained(self) -> np.ndarray:
        """Return the explained variance ratio of each component."""
        return self.variances / self.total_variance

    def projection(self) -> np.ndarray:
        """Return the whitening matrix for centred vectors, with shape (dimensions, components)."""
        return self.components.reshape(len(self.variances), len(self.sums)).T / np.sqrt(
            self.variances
        )


def is_valid_vector(vector: Column | str) -> Column:
    """Check that the vector is non-null and all its elements are finite numbers."""
    values = (col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    # array_contains returns null if there is no match and the array contains a null.
    has_non_finite = reduce(
        or_, (array_contains(values, value) for value in (np.nan, np.inf, -np.inf))
    )
    return has_non_finite.eqNullSafe(False)


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, truncating or zero-padding them to ``dimensions``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    if (lengths == dimensions).all():
        return values.astype(float).reshape(len(lengths), dimensions)
    matrix = np.zeros((len(lengths), dimensions))
    col_indices = np.arange(len(values)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    matrix[np.arange(dimensions) < lengths[:, None]] = values[col_indices < dimensions]
    return matrix


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def prepare_training_vectors(
    rows: DataFrame, input_col: str = "embedding", *, distinct: bool = True
) -> DataFrame:
    """Return the valid vectors as a ``vector`` column, zero-padded to a common length and deduplicated by default.

    Deduplication prevents a heavily duplicated text from becoming a principal component of its own.
    """
    vectors = rows.select(rows[input_col].alias("vector")).filter(
        is_valid_vector("vector")
    )
    min_length, max_length = vectors.agg(
        F.min(size("vector")), F.max(size("vector"))
    ).first()
    if (max_length or 0) > MAX_DIMENSIONS:
        raise ValueError(
            f"A vector has {max_length} dimensions, but a covariance matrix can have {MAX_DIMENSIONS}"
        )
    if min_length != max_length:
        padding = array_repeat(
            lit(0).cast(vectors.schema[0].dataType.elementType),
            max_length - size("vector"),
        )
        vectors = vectors.select(concat("vector", padding).alias("vector"))
    return materialize(deduplicate_rows(vectors, lit(True))) if distinct else vectors


def _sum_batch_matrices(
    vectors: DataFrame, batch_fn: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch and sum the resulting matrices. Each matrix row is reduced separately."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(batch_fn(batch["vector"]) for batch in batches)
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"row": np.arange(len(total)), "entries": _to_list_array(total)}
            )

    def merge_partial_sums(group: pa.Table) -> pa.Table:
        entries = pc.list_flatten(group["entries"]).to_numpy().reshape(len(group), -1)
        return pa.table(
            {
                "row": group["row"][:1],
                "entries": _to_list_array(entries.sum(axis=0, keepdims=True)),
            }
        )

    schema = "row bigint, entries array<double>"
    n_partitions = (
        _TASKS_PER_CORE * vectors.sparkSession.sparkContext.defaultParallelism
    )
    partial_sums = (
        vectors.select("vector")
        .coalesce(n_partitions)
        .mapInArrow(sum_partition, schema)
    )
    total = (
        partial_sums.groupBy("row")
        .applyInArrow(merge_partial_sums, schema)
        .toArrow()
        .sort_by("row")
    )
    return pc.list_flatten(total["entries"]).to_numpy().reshape(len(total) or 1, -1)


def compute_moments(vectors: DataFrame) -> Moments:
    """Compute the moments of ``prepare_training_vectors`` output, centring first so a large mean loses no precision."""
    (dimensions,) = vectors.select(size("vector")).first() or (0,)
    if not dimensions:
        return Moments(vectors.count(), np.zeros(0), np.zeros((0, 0)))
    ((count, *sums),) = _sum_batch_matrices(
        vectors,
        lambda batch: np.r_[len(batch), _to_matrix(batch, dimensions).sum(axis=0)][
            None
        ],
    )
    mean = np.array(sums) / count

    def compute_scatter_matrix(batch: pa.Array) -> np.ndarray:
        centred = _to_matrix(batch, dimensions) - mean
        return centred.T @ centred

    return Moments(
        int(count),
        np.array(sums),
        _sum_batch_matrices(vectors, compute_scatter_matrix) / count,
    )


def fit_whitening(vectors: DataFrame, n_components: int = MAX_DIMENSIONS) -> Whitening:
    """Fit the top ``n_components`` on ``prepare_training_vectors`` output, or fewer if the data has lower rank."""
    if n_components < 1:
        raise ValueError("Whitening needs at least one component")
    count, sums, covariance = compute_moments(vectors)
    if not covariance.any():
        return Whitening(count, sums, np.zeros((0, len(sums))), np.zeros(0), 0.0)
    variances, components = leading_eigenpairs(covariance, min(n_components, len(sums)))
    above_threshold = variances > _MIN_VARIANCE * variances[0]
    return Whitening(
        count,
        sums,
        components[above_threshold],
        variances[above_threshold],
        float(covariance.trace()),
    )


def _make_projector(
    rows: DataFrame, model: Whitening
) -> Callable[[pa.Array], np.ndarray]:
    mean = model.sums / max(model.count, 1)
    projection = rows.sparkSession.sparkContext.broadcast(model.projection())
    return lambda vectors: (_to_matrix(vectors, len(mean)) - mean) @ projection.value


def whiten(
    rows: DataFrame,
    model: Whitening,
    input_col: str = "embedding",
    output_col: str = "whitened",
) -> DataFrame:
    """Drop rows with an invalid vector and add the whitened vector as ``output_col``. Requires no shuffle."""
    project = _make_projector(rows, model)

    @arrow_udf("array<double>")
    def whiten_udf(vectors: pa.Array) -> pa.Array:
        return _to_list_array(project(vectors))

    return rows.filter(is_valid_vector(rows[input_col])).withColumn(
        output_col, whiten_udf(rows[input_col])
    )


def exact_scaled_squared_distance(model: Whitening, input_col: str) -> Column:
    """Compute each integer-valued vector's exact squared distance from the mean, scaled by the squared count.

    The result is null if it overflows 64 bits, or if a sum is too large to represent exactly as a double.
    """
    count, sums = model.count, model.sums

    @arrow_udf("bigint")
    def distance_udf(vectors: pa.Array) -> pa.Array:
        differences = count * _to_matrix(vectors, len(sums)) - sums
        in_range = (np.square(differences).sum(axis=1) < 1.5 * 2**63) & (
            np.abs(sums) < 2**52
        ).all()
        distances = np.square(
            np.where(in_range[:, None], differences, 0).astype(np.int64)
        ).sum(axis=1)
        return pa.array(distances, mask=~in_range | (distances < 0))

    return distance_udf(input_col)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity; 0 for empty input.

    Expects ``prepare_training_vectors`` output. Validates the fit on training data and detects drift on new data.
    """
    project = _make_projector(vectors, model)

    def compute_gram_matrix(batch: pa.Array) -> np.ndarray:
        """Prepend a column of ones to get the count and residual sums too. Whitening already centres the vectors."""
        whitened = np.c_[np.ones(len(batch)), project(batch)]
        return whitened.T @ whitened

    if not (totals := _sum_batch_matrices(vectors, compute_gram_matrix)).size:
        return 0.0
    mean = totals[0, 1:] / totals[0, 0]
    covariance = totals[1:, 1:] / totals[0, 0] - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(len(mean))).max(initial=0))
