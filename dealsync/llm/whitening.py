"""PCA whitening: project embeddings onto their top principal components, scaled to unit variance.

The covariance matrix is aggregated from per-partition sums over all rows. Its size depends only on
the dimension, so the driver runs the eigendecomposition and broadcasts the projection. Vectors are
never shuffled.

Moments are mergeable and are saved with the model, so new vectors can be whitened with the same
transform, or included in an incremental refit without rereading the original data.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    expr,
    forall,
    max_by,
    posexplode,
    posexplode_outer,
    size,
    when,
)

from dealsync.llm.eigen import leading_eigenpairs
from dealsync.llm.frames import (
    set_default_arrow_batch_size,
    checkpoint_and_release_shuffle,
)

# At this dimension the covariance matrix takes 128 MiB in every task and on the driver.
MAX_DIMENSIONS = 4096

# Values of this magnitude or more could overflow the sum of squares, so they count as infinite.
_MAX_ABS_VALUE = 1e140

# Variances below this fraction of the largest are rounding noise, which whitening would amplify.
_MIN_VARIANCE = 1e-10


@dataclass(frozen=True)
class Moments:
    """The mean and population covariance (divisor ``n``) of ``n`` vectors.

    The mean is ``origin + offset``. The two terms are stored separately to preserve precision.
    """

    n: int
    origin: np.ndarray
    offset: np.ndarray
    covariance: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of vectors of the same dimension. Either may be empty."""
        if not (self.n and other.n):
            return self if self.n else other
        if len(self.origin) != len(other.origin):
            raise ValueError(
                f"{len(self.origin)} and {len(other.origin)} dimensions don't add up"
            )
        n = self.n + other.n
        self_weight = self.n / n
        other_weight = other.n / n
        mean_diff = (other.origin - self.origin) + (other.offset - self.offset)
        within_cov = self_weight * self.covariance + other_weight * other.covariance
        between_cov = self_weight * other_weight * np.outer(mean_diff, mean_diff)
        return Moments(
            n,
            self.origin,
            self.offset + other_weight * mean_diff,
            within_cov + between_cov,
        )

    def identity_error(self) -> float:
        """Return the maximum absolute difference between the covariance and the identity matrix."""
        return float(
            np.abs(self.covariance - np.eye(len(self.origin))).max(initial=0.0)
        )


@dataclass(frozen=True)
class Whitening:
    """A model fitted from ``moments``, with ``components`` as columns by descending variance."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def of(cls, moments: Moments, n_components: int) -> "Whitening":
        """Fit the top principal components from precomputed ``moments``; see ``fit_whitening``."""
        if n_components < 1:
            raise ValueError("n_components must be at least 1")
        n_eigenpairs = min(n_components, len(moments.origin))
        variances, components = leading_eigenpairs(moments.covariance, n_eigenpairs)
        is_significant = variances > _MIN_VARIANCE * variances.max(initial=0.0)
        return cls(moments, variances[is_significant], components[:, is_significant])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model exactly as it was written by ``save``."""
        table = spark.read.parquet(path).toArrow().sort_by("dimension")
        n_dims = len(table)
        n, variances = (
            table[name][0].as_py() if n_dims else () for name in ("n", "variances")
        )
        origin, offset = (table[name].to_numpy() for name in ("origin", "offset"))
        covariance = _as_matrix(table["covariances"].combine_chunks(), n_dims)
        components = _as_matrix(table["loadings"].combine_chunks(), len(variances))
        return cls(
            Moments(n or 0, origin, offset, covariance), np.array(variances), components
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet with one row per dimension. Fails if ``path`` exists."""
        n_dims = len(self.moments.origin)
        vector_type = pa.list_(pa.float64())
        columns = {
            "dimension": np.arange(n_dims),
            "n": np.full(n_dims, self.moments.n),
            "origin": self.moments.origin,
            "offset": self.moments.offset,
            "covariances": pa.array(list(self.moments.covariance), vector_type),
            "loadings": pa.array(list(self.components), vector_type),
            "variances": pa.array([self.variances] * n_dims, vector_type),
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def apply(
        self,
        df: DataFrame,
        *,
        column: str = "embedding",
        output_column: str = "whitened",
    ) -> DataFrame:
        """Add each vector's projection onto the components, in standard deviations from the mean.

        Vectors that ``compute_moments`` would skip map to null. All rows and columns are preserved,
        except that an existing ``output_column`` is overwritten. Duplicate rows get identical
        results, and empty input gives empty output.
        """
        set_default_arrow_batch_size(df.sparkSession)
        projection = np.ascontiguousarray(self.components / np.sqrt(self.variances))
        broadcast_params = df.sparkSession.sparkContext.broadcast(
            (self.moments.origin, self.moments.offset, projection)
        )

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            origin, offset, weights = broadcast_params.value
            centred = _as_matrix(vectors, len(origin)) - origin - offset
            # Unlike a blocked matmul, einsum sums in the same order regardless of row position.
            values = np.einsum("nd,dk->nk", centred, weights).ravel()
            end_offsets = (
                np.cumsum(vectors.is_valid().to_numpy(zero_copy_only=False))
                * weights.shape[1]
            )
            return pa.ListArray.from_arrays(
                np.append(0, end_offsets), values, mask=vectors.is_null()
            )

        return df.withColumn(
            output_column,
            whiten(_valid_vector_or_null(column, len(self.moments.origin))),
        )


def fit_whitening(
    df: DataFrame, n_components: int, *, column: str = "embedding"
) -> Whitening:
    """Fit a whitening model on all vectors that ``compute_moments`` accepts.

    The model has fewer than ``n_components`` if the covariance has lower rank, and none for empty
    input or a single vector. Components with equal variance form an arbitrary orthonormal basis.
    """
    return Whitening.of(compute_moments(df, column=column), n_components)


def compute_moments(df: DataFrame, *, column: str = "embedding") -> Moments:
    """Compute the moments of the vectors in ``column``, centring them before taking products.

    All rows are included, even duplicates. A vector is skipped if it is null or empty, has a null
    or non-finite element, or does not have the most common length (ties go to the shortest). That
    length must not exceed ``MAX_DIMENSIONS``. Other columns are ignored.
    """
    set_default_arrow_batch_size(df.sparkSession)
    origin = _compute_mean_vector(
        df.select(_valid_vector_or_null(column).alias("vector"))
    )
    if not (n_dims := len(origin)):
        return Moments(0, origin, origin, np.empty((0, 0)))

    def compute_partial_gram(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Append a column of ones so that the Gram matrix also holds the sums and the row count.
        gram = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            centred = _as_matrix(batch[0], n_dims) - origin
            augmented = np.column_stack([centred, np.ones(len(centred))])
            gram += augmented.T @ augmented
        if gram[-1, -1]:
            lower_triangle = [row[: i + 1] for i, row in enumerate(gram)]
            yield pa.record_batch({"i": np.arange(n_dims + 1), "sums": lower_triangle})

    gram_entries = (
        df.select(_valid_vector_or_null(column, n_dims).alias("vector"))
        .mapInArrow(compute_partial_gram, "i long, sums array<double>")
        .select("i", posexplode("sums").alias("j", "part"))
        .groupBy("i", "j")
        .agg(F.sum("part"))
    )
    i, j, sums = (array.to_numpy() for array in gram_entries.toArrow().columns)
    gram = np.zeros((n_dims + 1, n_dims + 1))
    gram[i, j] = gram[j, i] = sums
    n = gram[-1, -1]
    offset = gram[-1, :-1] / n
    return Moments(
        int(n), origin, offset, gram[:-1, :-1] / n - np.outer(offset, offset)
    )


def _compute_mean_vector(vectors: DataFrame) -> np.ndarray:
    """Compute the mean of the vectors that have the most common length."""
    elements = vectors.select(size("vector").alias("width"), posexplode_outer("vector"))
    means = checkpoint_and_release_shuffle(
        elements.where("pos IS NOT NULL")
        .groupBy("width", "pos")
        .agg(count("*").alias("n"), avg("col").alias("mean"))
    )
    n_dims = means.agg(max_by("width", expr("struct(n, -width)"))).first()[0] or 0
    if n_dims > MAX_DIMENSIONS:
        raise ValueError(
            f"the vectors have {n_dims} dimensions, which is over {MAX_DIMENSIONS}"
        )
    mean_rows = means.where(col("width") == n_dims).select("pos", "mean").collect()
    return np.array([mean for _, mean in sorted(mean_rows)])


def _valid_vector_or_null(column: str, n_dims: int | None = None) -> Column:
    """Cast the vector to doubles, or return null for an invalid element or a length mismatch."""
    vector = col(column).cast("array<double>")
    # Spark orders NaN above all numbers, so this check also rejects NaN.
    is_valid = forall(vector, lambda x: F.abs(x) < _MAX_ABS_VALUE)
    return when(
        is_valid if n_dims is None else (size(vector) == n_dims) & is_valid, vector
    )


def _as_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """Convert the non-null vectors to a matrix with one vector per row."""
    return (
        vectors.flatten().to_numpy().reshape(len(vectors) - vectors.null_count, n_dims)
    )
