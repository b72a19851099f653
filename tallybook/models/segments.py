"""Segment clients by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, datediff, lit, log1p, stddev_pop

from tallybook.functions.money import total
from tallybook.operators.relational import filter_not_null
from tallybook.session import checkpoint_to_shared_dir

RFM_COLUMNS = ("recency_days", "invoice_rows", "revenue")

# A standard deviation below this is rounding noise in a feature that is constant across clients.
_ZERO_SPREAD_TOLERANCE = 1e-12


def client_segments(
    invoices: DataFrame, as_of: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each client's RFM metrics and `segment`, from k-means on the log-transformed, standardised metrics."""
    clients = checkpoint_to_shared_dir(
        filter_not_null(invoices, "client_key")
        .filter((col("amount") > 0) & (col("issued_on") <= as_of))
        .groupBy("client_key")
        .agg(
            datediff(lit(as_of), F.max("issued_on")).alias("recency_days"),
            F.count("*").alias("invoice_rows"),
            total("amount").alias("revenue"),
        )
    )
    log_features = [log1p(name) for name in RFM_COLUMNS]
    count, means, stddevs = clients.agg(
        F.count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if count == 0:
        return clients.withColumn("segment", lit(0))

    standardised = (
        (value - mean) / stddev if stddev > _ZERO_SPREAD_TOLERANCE else lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs)
    )
    client_features = clients.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    ).fit(client_features)
    return model.transform(client_features).drop("features")
