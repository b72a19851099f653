"""PCA whitening: centre embeddings, project them onto their principal axes and scale them to unit variance.

Spark aggregates the mean and then the centred covariance over all distinct vectors. Only the covariance matrix, whose
size depends on the dimensionality alone, is collected to the driver for eigendecomposition (`qdwh`). The resulting
projection is broadcast and applied to every row without a shuffle.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    col,
    floor,
    lit,
    max_by,
    struct,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)
from pyspark.sql.types import IntegralType

from tallybook.llm.batches import lengths_to_offsets, limit_arrow_batch_size
from tallybook.llm.qdwh import leading_eigenpairs
from tallybook.session import staged

# Limits the covariance matrix and the broadcast projection matrix to 128 MB each.
MAX_DIMENSIONS = 4096

# Sums of squares of entries up to this magnitude stay finite for any number of rows.
MAX_ENTRY = 1e60

# Components below this fraction of the first component's variance are rounding noise and must not be amplified.
MIN_VARIANCE_SHARE = 1e-12


@dataclass(frozen=True)
class WhiteningModel:
    """PCA whitening parameters fitted on `count` vectors with per-dimension `sums`.

    The columns of `axes` are unit-length principal axes, and `variances` holds their variances in descending order.
    Sums are exact for integer vectors. Each axis is oriented so that its largest-magnitude entry is positive.
    """

    count: int
    sums: tuple[int | float, ...]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.count for total in self.sums])

    @property
    def projection(self) -> np.ndarray:
        """The matrix that maps a centred vector to its whitened coordinates."""
        return self.axes / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, relative to the total variance in all dimensions."""
        return self.variances / self.total_variance


def quantize_embedding(embedding: Column, steps: int, offset: int = 0) -> Column:
    """Quantize each entry c to the long `floor(steps * c) + offset`, or null if it is null, non-finite or overflows.

    Vectors that differ only by rounding noise usually become equal, so `deduplicate_vectors` keeps just one of them.
    """

    def quantize_entry(entry: Column) -> Column:
        scaled = entry.cast("double") * steps
        return when(F.abs(scaled) < 2.0**63, try_add(floor(scaled), lit(offset)))

    return transform(embedding, quantize_entry)


def deduplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the distinct valid `embedding` values as a materialized DataFrame.

    Heavily duplicated vectors are partially aggregated before the shuffle. A vector is invalid if it is null or empty,
    or has an entry that is null, non-finite or larger in magnitude than `MAX_ENTRY`. Only vectors of the most common
    length among the distinct vectors are kept, with ties broken by the greatest length.
    """
    distinct = staged(
        embeddings.select("embedding").filter(_is_valid_vector()).distinct()
    )
    length_counts = distinct.groupBy(F.size("embedding").alias("length")).count()
    most_common_length = length_counts.agg(
        max_by("length", struct("count", "length"))
    ).first()[0]
    return distinct.filter(F.size("embedding") == most_common_length)


def fit_whitening(
    vectors: DataFrame, num_components: int | None = None
) -> WhiteningModel:
    """Fit a model with the top `num_components` (default: all) on the output of `deduplicate_vectors`.

    Uses the population covariance. Zero-variance directions are dropped, so fewer than two vectors yield no
    components. Components with equal variance form an arbitrary orthonormal basis of their subspace.
    """
    count, sums = _compute_count_and_sums(vectors)
    covariance = _covariance(vectors, count, sums)
    variances, axes = leading_eigenpairs(
        covariance, len(sums) if num_components is None else num_components
    )
    has_variance = variances > MIN_VARIANCE_SHARE * variances.max(initial=0)
    axes = axes * [math.copysign(1, max(axis, key=abs)) for axis in axes.T]
    return WhiteningModel(
        count,
        sums,
        axes[:, has_variance],
        variances[has_variance],
        float(np.trace(covariance)),
    )


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add the `whitened` array column, keeping only rows with a valid `embedding` of the model's dimensionality.

    Rows are processed independently, so duplicate rows and nulls in other columns are preserved. An existing
    `whitened` column is overwritten. Empty input returns an empty DataFrame.
    """
    spark = embeddings.sparkSession
    broadcast_params = spark.sparkContext.broadcast((model.mean, model.projection))

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        mean, projection = broadcast_params.value
        coordinates = (_to_matrix(vectors, len(mean)) - mean) @ projection
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * projection.shape[1], coordinates.ravel()
        )

    limit_arrow_batch_size(spark)
    return _filter_compatible_embeddings(embeddings, model).withColumn(
        "whitened", project("embedding")
    )


def unwhiten(df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add the `restored` array column by applying the inverse transform to the `whitened` coordinates.

    With all components this recovers the original embedding; with fewer, the nearest point in their span. The result
    is null unless there is exactly one coordinate per component and all are valid. Rows are processed independently,
    so duplicate rows and other columns are preserved. An existing `restored` column is overwritten. Empty input
    returns an empty DataFrame.
    """
    spark = df.sparkSession
    broadcast_params = spark.sparkContext.broadcast(
        (model.mean, (model.axes * np.sqrt(model.variances)).T)
    )

    @arrow_udf("array<double>")
    def restore(coordinates: pa.Array) -> pa.Array:
        mean, inverse_projection = broadcast_params.value
        vectors = (
            _to_matrix(coordinates.drop_null(), len(inverse_projection))
            @ inverse_projection
            + mean
        )
        offsets = lengths_to_offsets(np.asarray(coordinates.is_valid()) * len(mean))
        return pa.ListArray.from_arrays(
            offsets, vectors.ravel(), mask=coordinates.is_null()
        )

    limit_arrow_batch_size(spark)
    is_compatible = _is_valid_vector("whitened") & (
        F.size("whitened") == len(model.variances)
    )
    return df.withColumn("restored", restore(when(is_compatible, col("whitened"))))


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save the model losslessly to a new directory, so that later vectors can be whitened into the same space."""
    stats = {
        "count": model.count,
        "sums": model.sums,
        "total_variance": model.total_variance,
    }
    summary_json = json.dumps(stats | {"variances": model.variances.tolist()})
    axes = pa.array([None, *model.axes.T], pa.list_(pa.float64()))
    columns = {
        "component": np.arange(len(axes)),
        "axis": axes,
        "summary": [summary_json, *[None] * len(model.variances)],
    }
    spark.createDataFrame(pa.table(columns)).coalesce(1).write.parquet(path)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model written by `save_whitening`: a summary row followed by one row per component axis."""
    table = (
        spark.read.parquet(path)
        .limit(MAX_DIMENSIONS + 1)
        .toArrow()
        .sort_by("component")
    )
    summary = json.loads(table["summary"][0].as_py())
    sums = tuple(summary["sums"])
    variances = np.array(summary["variances"])
    axes = _to_matrix(table["axis"].combine_chunks().drop_null(), len(sums)).T
    return WhiteningModel(
        summary["count"], sums, axes, variances, summary["total_variance"]
    )


def identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix, or 0 if empty."""
    valid_vectors = _filter_compatible_embeddings(vectors, model)
    covariance = _covariance(
        valid_vectors, *_compute_count_and_sums(valid_vectors), model.projection
    )
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def scaled_deviation(embedding: Column, model: WhiteningModel) -> Column:
    """Compute `count**2` times an integer vector's squared distance from the mean exactly, or null on long overflow."""
    count = lit(model.count).cast("long")
    sums = lit([str(total) for total in model.sums]).try_cast("array<long>")
    diffs = zip_with(
        embedding,
        sums,
        lambda entry, total: try_subtract(try_multiply(count, entry), total),
    )
    return aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )


def _compute_count_and_sums(vectors: DataFrame) -> tuple[int, tuple[int | float, ...]]:
    """Return the count and per-dimension sums of equal-length vectors by aggregating per-batch partial sums."""
    is_integer = isinstance(
        vectors.schema["embedding"].dataType.elementType, IntegralType
    )

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            entries = batch["embedding"].flatten().to_numpy().reshape(len(batch), -1)
            sums = (
                _exact_sums(entries.astype(np.int64))
                if is_integer
                else entries.sum(axis=0, dtype=np.float64)
            )
            counts = np.full(len(sums), len(batch))
            yield pa.record_batch(
                {"dimension": np.arange(len(sums)), "vectors": counts, "total": sums}
            )

    limit_arrow_batch_size(vectors.sparkSession)
    schema = f"dimension long, vectors long, total {'decimal(38, 0)' if is_integer else 'double'}"
    partial_sums = vectors.select("embedding").mapInArrow(compute_partial_sums, schema)
    by_dimension = partial_sums.groupBy("dimension").agg(
        *(F.sum(name).alias(name) for name in ("vectors", "total"))
    )
    totals = by_dimension.orderBy("dimension").limit(MAX_DIMENSIONS + 1).collect()
    if len(totals) > MAX_DIMENSIONS:
        raise ValueError(f"Vectors may have at most {MAX_DIMENSIONS} dimensions.")
    if not totals:
        return 0, ()
    return totals[0].vectors, tuple(
        int(row.total) if is_integer else row.total for row in totals
    )


def _exact_sums(entries: np.ndarray) -> pa.Array:
    """Return exact column sums. The upper and lower 32 bits are summed separately to avoid overflow."""
    upper, lower = (
        half.sum(axis=0).astype(object)
        for half in (entries >> 32, entries & 0xFFFFFFFF)
    )
    return pa.array(((upper << 32) + lower).tolist(), pa.decimal128(38, 0))


def _covariance(
    vectors: DataFrame,
    count: int,
    sums: tuple[int | float, ...],
    projection: np.ndarray | None = None,
) -> np.ndarray:
    """Compute the covariance matrix of `vectors`, optionally after applying `projection`.

    `count` and `sums` come from `_compute_count_and_sums`. Vectors are centred first, so a large mean does not reduce
    precision. Each task sums the outer products for its partition, and Spark aggregates the results element-wise.
    """
    if not count:
        return np.zeros((0, 0))
    mean = np.array([total / count for total in sums])
    size = len(mean) if projection is None else projection.shape[1]

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            centred = _to_matrix(batch["embedding"], len(mean)) - mean
            if projection is not None:
                centred = centred @ projection
            products += centred.T @ centred
        flat_indices = np.flatnonzero(np.triu(products))
        yield pa.record_batch(
            {"cell": flat_indices, "product": products.ravel()[flat_indices]}
        )

    limit_arrow_batch_size(vectors.sparkSession)
    partial_sums = vectors.select("embedding").mapInArrow(
        compute_partial_sums, "cell long, product double"
    )
    totals = (
        partial_sums.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    upper_triangle = np.zeros((size, size))
    upper_triangle.put(totals["cell"].to_numpy(), totals["product"].to_numpy())
    return (upper_triangle + np.triu(upper_triangle, 1).T) / count


def _filter_compatible_embeddings(
    embeddings: DataFrame, model: WhiteningModel
) -> DataFrame:
    return embeddings.filter(
        _is_valid_vector() & (F.size("embedding") == len(model.sums))
    )


def _is_valid_vector(vector_col: str = "embedding") -> Column:
    """Check that a vector is non-empty and has no null, NaN or out-of-range entries.

    Avoids higher-order functions, which would disable whole-stage code generation. The NaN check evaluates to null if
    an entry is null, so it also rejects those vectors.
    """
    entries = col(vector_col).cast("array<double>")
    is_bounded = (array_min(entries) >= -MAX_ENTRY) & (array_max(entries) <= MAX_ENTRY)
    return is_bounded & ~array_contains(entries, math.nan)


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), dimensions)
    )
