"""Identify the client who made a payment from its statement line, excluding the payment reference."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode_outer,
    lit,
    lower,
    min_by,
    position,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
)

from tallybook.functions import statements
from tallybook.operators import ledger
from tallybook.operators.relational import lookup_join, filter_not_null, with_computed
from tallybook.session import checkpoint_to_shared_dir

WORD = r"\p{L}{4,}"

# Minimum smoothed confidence for a word to identify a client: client occurrences / (total occurrences + 1).
MIN_WORD_CONFIDENCE = 0.5


def payer_identification(
    invoices: DataFrame, credits: DataFrame, cutoff: date
) -> DataFrame:
    """Return the `predicted_key` of each credit on or after `cutoff`, with the `actual_key` from its reference.

    Earlier credits are used to learn the most frequent client for each account and word. A known account takes
    precedence. Unseen accounts fall back to the highest-confidence word, which is usually part of the payer's name.
    """
    invoice_clients = ledger.deduplicate_invoices(
        invoices, "client_key"
    ).withColumnRenamed("client_key", "actual_key")
    labelled = checkpoint_to_shared_dir(
        _with_payer_features(lookup_join(credits, invoice_clients, "invoice_no"))
    )
    word = explode_outer(
        array_distinct(regexp_extract_all(lower("wording"), lit(WORD), 0))
    )

    training = filter_not_null(labelled.filter(col("booked_on") < cutoff), "actual_key")
    account_lookup = _most_frequent_keys(training, "account")
    word_lookup = _most_frequent_keys(training.withColumn("word", word), "word").filter(
        col("confidence") >= MIN_WORD_CONFIDENCE
    )

    by_account = checkpoint_to_shared_dir(
        lookup_join(
            labelled.filter(col("booked_on") >= cutoff), account_lookup, "account"
        )
    )
    unmatched = by_account.filter(col("predicted_key").isNull()).select(
        "line", "actual_key", word.alias("word")
    )
    by_word = (
        lookup_join(unmatched, word_lookup, "word")
        .groupBy("line", "actual_key")
        .agg(_top_scoring_key("confidence"))
    )
    return (
        filter_not_null(by_account, "predicted_key")
        .select(*by_word.columns)
        .union(by_word)
    )


def _with_payer_features(credits: DataFrame) -> DataFrame:
    """Add the payer's `account` and the `wording` that follows it, which contains the name and message.

    To prevent label leakage from invoice numbers, the reference is masked and word tokens exclude digits.
    """
    masked = credits.withColumn(
        "text", regexp_replace("line", statements.PAYMENT_REF, " ")
    )
    payer_text = substr("text", coalesce(position("account", "text"), lit(1)))
    return with_computed(masked, account=statements.other_account("text")).select(
        "line", "booked_on", "actual_key", "account", payer_text.alias("wording")
    )


def _most_frequent_keys(examples: DataFrame, feature_col: str) -> DataFrame:
    """Return the most frequent client key and its smoothed confidence for each value of `feature_col`."""
    key_counts = (
        filter_not_null(examples, feature_col)
        .groupBy(feature_col, col("actual_key").alias("predicted_key"))
        .count()
    )
    return key_counts.groupBy(feature_col).agg(
        _top_scoring_key("count"),
        (F.max("count") / (F.sum("count") + 1)).alias("confidence"),
    )


def _top_scoring_key(score_col: str) -> Column:
    sort_key = struct(col(score_col).isNull(), -col(score_col), "predicted_key")
    return min_by("predicted_key", sort_key).alias("predicted_key")
