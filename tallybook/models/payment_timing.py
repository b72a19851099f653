"""Predict late-payment risk and payment delay from a client's history and the invoice's relative size for that client.

Both models take one row per invoice with `client_key`, `due_on`, `amount` and `first_paid_on`, and train only
on data available before `cutoff`.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    greatest,
    least,
    lit,
    log,
    median,
    trunc,
)

from tallybook.operators.relational import (
    lookup_join,
    filter_not_null,
    cross_join_single_row,
)
from tallybook.session import checkpoint_to_shared_dir

# Prior weights for the intercept, the log odds of the client's smoothed late rate and the relative invoice size. With
# no training data, the risk equals that rate. The prior carries as much weight as a few hundred invoices.
PRIOR_WEIGHTS = (0.0, 1.0, 0.0)
PRIOR_PRECISION = 50.0
MAX_NEWTON_STEPS = 12

# Deviations from a client's median delay are clipped to this many days when estimating the effect of invoice size.
MAX_DEVIATION_DAYS = 30


def late_payment_risk(invoices: DataFrame, cutoff: date, as_of: date) -> DataFrame:
    """Predict the late-payment `risk` of each invoice due on or after `cutoff` and before `as_of`.

    Fits a regularised logistic regression on the client's smoothed late rate and the invoice's relative size.
    Training features are point-in-time: they use only the client's earlier months, as they would for a new invoice.
    """
    paid_on_time = coalesce(col("first_paid_on") <= col("due_on"), lit(False))
    labelled = checkpoint_to_shared_dir(
        _filter_payable_invoices(invoices)
        .filter(col("due_on") < as_of)
        .withColumn("late", ~paid_on_time)
    )
    training = labelled.filter(col("due_on") < cutoff).withColumn(
        "month", trunc("due_on", "month")
    )

    agg_exprs = {
        "seen": count("*"),
        "seen_late": count_if("late"),
        "seen_size": F.sum("size"),
    }
    invoice_count, late_count, _ = training.agg(*agg_exprs.values()).first()
    features = _risk_features(overall_rate=(late_count + 0.5) / (invoice_count + 1))
    monthly_stats = training.groupBy("client_key", "month").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )

    history_window = (
        Window.partitionBy("client_key")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    historical_stats = monthly_stats.withColumns(
        {name: F.sum(name).over(history_window) for name in agg_exprs}
    )
    examples = checkpoint_to_shared_dir(
        lookup_join(training, historical_stats, ["client_key", "month"]).select(
            "late", "size", *agg_exprs
        )
    )
    weights = _fit_weights(examples, features)

    stats_at_cutoff = monthly_stats.groupBy("client_key").agg(
        *(F.sum(name).alias(name) for name in agg_exprs)
    )
    is_single_class = invoice_count > 0 and late_count in (0, invoice_count)
    risk = (
        lit(late_count / invoice_count)
        if is_single_class
        else _predict_probability(features, weights)
    )
    return lookup_join(
        labelled.filter(col("due_on") >= cutoff), stats_at_cutoff, "client_key"
    ).select("invoice_no", "late", risk.alias("risk"))


def _risk_features(overall_rate: float) -> list[Column]:
    invoice_count = coalesce("seen", lit(0))
    late_count = coalesce("seen_late", lit(0))
    client_log_odds = log(
        (late_count + overall_rate) / (invoice_count - late_count + 1 - overall_rate)
    )
    relative_size = coalesce(col("size") - col("seen_size") / col("seen"), lit(0.0))
    return [lit(1.0), client_log_odds, relative_size]


def _predict_probability(features: Sequence[Column], weights: np.ndarray) -> Column:
    return 1 / (
        1
        + exp(
            -sum(feature * float(weight) for feature, weight in zip(features, weights))
        )
    )


def _fit_weights(examples: DataFrame, features: Sequence[Column]) -> np.ndarray:
    """Fit maximum a posteriori (MAP) weights using Newton's method. Each step is one aggregation over all examples."""
    weights = np.array(PRIOR_WEIGHTS)
    for _ in range(MAX_NEWTON_STEPS):
        risk = col("risk")
        gradient_terms = [
            (col("late").cast("double") - risk) * feature for feature in features
        ]
        hessian_terms = [
            risk * (1 - risk) * feature_i * feature_j
            for feature_i in features
            for feature_j in features
        ]
        sums = (
            array(*(coalesce(F.sum(term), lit(0.0)) for term in terms))
            for terms in (gradient_terms, hessian_terms)
        )
        gradient, hessian = (
            examples.withColumn("risk", _predict_probability(features, weights))
            .agg(*sums)
            .first()
        )
        step = np.linalg.solve(
            np.reshape(hessian, (len(weights), -1))
            + PRIOR_PRECISION * np.eye(len(weights)),
            gradient - PRIOR_PRECISION * (weights - PRIOR_WEIGHTS),
        )
        # Cap the step size at 1, since a full Newton step can overshoot when the prior is far from the optimum.
        weights = weights + step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-2:
            break
    return weights


def payment_date_forecast(invoices: DataFrame, cutoff: date) -> DataFrame:
    """Return the predicted and actual days from due date to payment for paid invoices due on or after `cutoff`.

    The prediction is the client's median delay plus a fitted adjustment for the invoice's size relative to that
    client's average. New clients fall back to the overall median delay.
    """
    paid_invoices = filter_not_null(_filter_payable_invoices(invoices), "first_paid_on")
    labelled = checkpoint_to_shared_dir(
        paid_invoices.withColumn("actual_delay", datediff("first_paid_on", "due_on"))
    )
    training = labelled.filter(
        (col("due_on") < cutoff) & (col("first_paid_on") < cutoff)
    )
    client_stats = checkpoint_to_shared_dir(
        training.groupBy("client_key").agg(
            median("actual_delay").alias("usual_delay"), avg("size").alias("usual_size")
        )
    )

    relative_size = col("size") - col("usual_size")
    deviation = col("actual_delay") - col("usual_delay")
    clipped_deviation = greatest(
        least(deviation, lit(MAX_DEVIATION_DAYS)), lit(-MAX_DEVIATION_DAYS)
    )
    overall_stats = lookup_join(training, client_stats, "client_key").agg(
        median("actual_delay").alias("overall_delay"),
        # Ridge regression slope, which stays 0 when invoice sizes have no variance.
        (
            F.sum(relative_size * clipped_deviation) / (F.sum(relative_size**2) + 1)
        ).alias("days_per_size"),
    )
    predicted_delay = coalesce(
        col("usual_delay") + col("days_per_size") * relative_size,
        "overall_delay",
        lit(0.0),
    )
    holdout = lookup_join(
        labelled.filter(col("due_on") >= cutoff), client_stats, "client_key"
    )
    return cross_join_single_row(holdout, overall_stats).select(
        "invoice_no", "actual_delay", predicted_delay.alias("predicted_delay")
    )


def _filter_payable_invoices(invoices: DataFrame) -> DataFrame:
    return (
        filter_not_null(invoices, "due_on")
        .filter(col("amount") > 0)
        .withColumn("size", log("amount"))
    )
