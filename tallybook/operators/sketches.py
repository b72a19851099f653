"""Approximate aggregations using mergeable sketches, for datasets too large to aggregate exactly on every run."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    last_day,
    lit,
    percentile_approx,
    posexplode,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    year,
)

from tallybook.functions.dates import quarter_end, year_end
from tallybook.functions.integers import bit_mask
from tallybook.operators import receivables
from tallybook.operators.relational import lookup_join, filter_not_null

# 2^14 registers give HyperLogLog a standard error of 0.8%.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Spark's quantile sketch uses doubles, which round-trip amounts of up to 15 digits without precision loss.
EXACT_DOUBLE_LIMIT = 10**13

# With this many counters, the frequent-items sketch has an error below 0.03% of the row count.
TRACKED_ITEMS = 10_000
MERGE_GROUPS = 256


def active_clients(invoices: DataFrame) -> DataFrame:
    """Estimate distinct clients per month, quarter and year by building monthly HLL sketches and merging them."""
    monthly_sketches = (
        filter_not_null(invoices, "client_key", "issued_on").groupBy(
            last_day("issued_on").alias("month")
        )
        # Hash the key first because the sketch ignores empty strings.
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64("client_key"), HLL_PRECISION).alias("sketch"),
        )
    )
    period_ends = {
        "month": col("month"),
        "quarter": quarter_end("month"),
        "year": year_end("month"),
    }
    periods = (
        struct(lit(grain).alias("grain"), end.alias("period_end"))
        for grain, end in period_ends.items()
    )
    return (
        monthly_sketches.select(inline(array(*periods)), "rows", "sketch")
        .groupBy("grain", "period_end")
        .agg(
            F.sum("rows").alias("invoice_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_clients"),
        )
    )


def estimate_amount_quantiles(invoices: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of amounts per year. Each result is an actual invoice amount."""
    rows = filter_not_null(invoices, "issued_on", "amount").select(
        year("issued_on").alias("issue_year"), "amount"
    )
    amount_as_double = col("amount").cast("double")
    estimates = (
        rows.groupBy("issue_year")
        .agg(
            count("*").alias("invoice_rows"),
            percentile_approx(
                amount_as_double, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        .select(
            "issue_year",
            "invoice_rows",
            posexplode("estimates").alias("place", "estimate"),
        )
    )
    # Recover exact values for amounts that lose precision as doubles.
    # Parquet statistics let this second scan skip files that contain none.
    large_amounts = (
        rows.filter(~col("amount").between(-EXACT_DOUBLE_LIMIT, EXACT_DOUBLE_LIMIT))
        .groupBy("issue_year", amount_as_double.alias("estimate"))
        .agg(F.min("amount").alias("exact"))
    )
    amount = coalesce("exact", col("estimate").try_cast(rows.schema["amount"].dataType))
    return (
        estimates.join(large_amounts, ["issue_year", "estimate"], "left")
        .groupBy("issue_year", "invoice_rows")
        .agg(
            *(
                F.max(when(col("place") == index, amount)).alias(name)
                for index, name in enumerate(QUANTILES)
            )
        )
    )


def estimate_frequent_services(invoices: DataFrame, min_share: float) -> DataFrame:
    """Return descriptions whose estimated share of rows is at least `min_share`, with their estimated counts.

    Each task builds one sketch. The sketches are merged in two stages so that no single task receives them all.
    """
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("description"), lit(TRACKED_ITEMS)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(TRACKED_ITEMS)
    )
    top_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / min_share))
    )
    return (
        filter_not_null(invoices, "description")
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(count("*").alias("rows"), partial_sketch.alias("sketch"))
        .groupBy(lit(True))
        .agg(F.sum("rows").alias("rows"), merged_sketch.alias("sketch"))
        .select("rows", inline(top_items))
        .filter(col("count") >= col("rows") * min_share)
        .select(col("item").alias("description"), col("count").alias("estimated_rows"))
    )


def screen_unpaid_invoices(
    invoices: DataFrame, paid: DataFrame, statement_lines: DataFrame, as_of: date
) -> DataFrame:
    """Find unpaid overdue rows using a bitmap of the invoice numbers marked paid or mentioned in bank statements.

    Invoice numbers are consecutive, so 64 of them pack into one word, and each task pre-aggregates its words before
    the shuffle. The bitmap is about as compact as a Bloom filter, but has no false positives to hide unpaid rows.
    """
    overdue = receivables.filter_overdue(invoices, as_of)
    word_index = shiftright("invoice_no", 6)
    invoice_mask = bit_mask(col("invoice_no"))
    bitmap = (
        paid.select("invoice_no")
        .union(receivables.find_mentioned_numbers(statement_lines, overdue))
        .groupBy(word_index.alias("word"))
        .agg(bit_or(invoice_mask).alias("bits"))
    )
    return (
        lookup_join(overdue.withColumn("word", word_index), bitmap, "word")
        .filter(coalesce(col("bits").bitwiseAND(invoice_mask), lit(0)) == 0)
        .select("row_id", "invoice_no", "client_key", "amount")
    )
