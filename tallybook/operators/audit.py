"""Audit checks that detect errors in manually maintained accounting data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bit_xor,
    broadcast,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    inline,
    lag,
    lead,
    lit,
    sha2,
    shiftright,
    size,
    struct,
    substring,
    when,
    xxhash64,
    year,
)

from tallybook.functions.integers import integer_divide
from tallybook.functions.money import coalesce_to_zero, total, total_if
from tallybook.functions.text import first_match
from tallybook.operators import graph, ledger
from tallybook.operators.ordered import (
    with_row_number,
    with_running_totals,
    with_previous,
)
from tallybook.operators.relational import (
    flag_matches,
    lookup_join,
    repeated,
    filter_not_null,
    cross_join_single_row,
)
from tallybook.schemas import AMOUNT_TYPE, CLIENT_DETAILS, INVOICE_FIELDS, TOTAL_TYPE
from tallybook.session import checkpoint_to_shared_dir, staged

QUALITY_CHECKS = (
    *(f"null_{name}" for name in INVOICE_FIELDS),
    "due_before_issue",
    "repeated_number",
    "unknown_client",
)

# Matches the reference to the amended invoice in a credit note or correction.
AMENDED_NUMBER = r"č\. ([0-9]+)"

# Blocks of 512 consecutive row IDs or invoice numbers bound the size of each window partition.
_BLOCK_BITS = 9


def with_failed_checks(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Add `failed_checks`, an array naming the quality checks each row fails (empty if all pass)."""
    flagged = flag_matches(
        invoices, ledger.find_duplicate_numbers(invoices), "invoice_no", "repeated"
    )
    flagged = flag_matches(flagged, clients, "client_key", "registered")
    failure_conditions = {
        **{f"null_{name}": col(name).isNull() for name in INVOICE_FIELDS},
        "due_before_issue": col("due_on") < col("issued_on"),
        "repeated_number": col("repeated"),
        "unknown_client": col("client_key").isNotNull() & ~col("registered"),
    }
    failed_checks = array_compact(
        array(*(when(failure_conditions[name], name) for name in QUALITY_CHECKS))
    )
    return flagged.select(*invoices.columns, failed_checks.alias("failed_checks"))


def build_quality_report(checked_invoices: DataFrame) -> DataFrame:
    """Return the failed row count and amount per check and for `any` check, including checks with no failures."""
    failure_conditions = {
        name: array_contains("failed_checks", name) for name in QUALITY_CHECKS
    }
    failure_conditions["any"] = size("failed_checks") > 0
    check_summaries = (
        struct(
            lit(name).alias("check_name"),
            count_if(condition).alias("failed_rows"),
            total_if(condition).alias("failed_amount"),
        )
        for name, condition in failure_conditions.items()
    )
    return checked_invoices.agg(array(*check_summaries).alias("lines")).select(
        inline("lines")
    )


def invoice_number_gaps(invoices: DataFrame, max_gap: int) -> DataFrame:
    """Find ranges of unused invoice numbers. Gaps longer than `max_gap` start a new series and are ignored.

    Numbers are partitioned into fixed-width blocks. Those near the start of a block are also copied to the
    previous block, so that gaps crossing a block boundary are detected.
    """
    block_bits = max_gap.bit_length() + 4
    invoice_no = col("invoice_no")
    block_id = shiftright(invoice_no, block_bits)
    near_start = invoice_no.bitwiseAND((1 << block_bits) - 1) <= max_gap
    next_number = lead(invoice_no).over(Window.partitionBy("block").orderBy(invoice_no))
    missing_count = col("following") - invoice_no - 1
    return (
        ledger.get_distinct_numbers(invoices)
        .withColumn(
            "block",
            explode(
                when(near_start, array(block_id, block_id - 1)).otherwise(
                    array(block_id)
                )
            ),
        )
        .withColumn("following", next_number)
        .filter((col("block") == block_id) & missing_count.between(1, max_gap))
        .select(
            (invoice_no + 1).alias("gap_from"),
            (col("following") - 1).alias("gap_to"),
            missing_count.alias("missing_count"),
        )
    )


def out_of_sequence_invoices(invoices: DataFrame) -> DataFrame:
    """Find invoice numbers dated earlier than the preceding number in the same year.

    Dropping a number whose date lies between those of its two neighbours does not affect the result. A window
    over each block filters those out first, leaving few rows to be ordered across blocks.
    """
    window = Window.partitionBy(
        "issue_year", shiftright("invoice_no", _BLOCK_BITS)
    ).orderBy("invoice_no")
    is_in_sequence = col("issued_on").between(
        lag("issued_on").over(window), lead("issued_on").over(window)
    )
    candidates = checkpoint_to_shared_dir(
        filter_not_null(invoices, "invoice_no", "issued_on")
        .groupBy("invoice_no")
        .agg(F.min("issued_on").alias("issued_on"))
        .withColumn("issue_year", year("issued_on"))
        .withColumn("in_step", coalesce(is_in_sequence, lit(False)))
        .filter(~col("in_step"))
    )
    return (
        with_previous(
            candidates, order=["invoice_no"], group=["issue_year"], also=["issued_on"]
        )
        .filter(col("issued_on") < col("previous.issued_on"))
        .select(
            "invoice_no",
            "issued_on",
            col("previous.invoice_no").alias("previous_no"),
            col("previous.issued_on").alias("previous_issued_on"),
            datediff("previous.issued_on", "issued_on").alias("days_back"),
        )
    )


def repeated_client_inflation(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Find duplicate client keys and the revenue overstated by the resulting join fan-out."""
    duplicate_keys = (
        clients.groupBy("client_key")
        .agg(
            count("*").alias("register_rows"),
            count_distinct(struct(*CLIENT_DETAILS)).alias("variants"),
        )
        .filter(col("register_rows") > 1)
    )
    client_totals = (
        filter_not_null(invoices, "issued_on")
        .groupBy("client_key")
        .agg(count("*").alias("invoice_rows"), total("amount").alias("revenue"))
    )
    return lookup_join(duplicate_keys, client_totals, "client_key").select(
        *duplicate_keys.columns,
        coalesce("invoice_rows", lit(0)).alias("invoice_rows"),
        coalesce_to_zero(col("revenue") * (col("register_rows") - 1)).alias(
            "overstated_revenue"
        ),
    )


def double_billing_suspects(invoices: DataFrame, within_days: int) -> DataFrame:
    """Find rows that duplicate a recent row's client, description and amount under a different invoice number."""
    match_keys = ("client_key", "description", "amount")
    candidates = filter_not_null(
        invoices, "invoice_no", "issued_on", *match_keys
    ).filter(col("amount") > 0)
    return (
        with_previous(
            candidates,
            order=["issued_on", "row_id"],
            group=match_keys,
            also=["invoice_no"],
        )
        .withColumn("earlier_no", col("previous.invoice_no"))
        .withColumn("days_apart", datediff("issued_on", "previous.issued_on"))
        .filter(
            (col("earlier_no") != col("invoice_no"))
            & (col("days_apart") <= within_days)
        )
        .select(
            "row_id", "invoice_no", "client_key", "amount", "earlier_no", "days_apart"
        )
    )


def unusual_invoice_amounts(
    invoices: DataFrame, min_rows: int, mad_threshold: int
) -> DataFrame:
    """Find outliers more than `mad_threshold` median absolute deviations (MAD) from the client's median amount."""
    candidates = filter_not_null(invoices, "client_key").filter(col("amount") > 0)
    abs_deviation = F.abs(col("amount") - col("median_amount")).cast(AMOUNT_TYPE)

    counts = checkpoint_to_shared_dir(
        candidates.groupBy("client_key", "amount").agg(count("*").alias("occurrences"))
    )
    group_sizes = (
        counts.groupBy("client_key")
        .agg(F.sum("occurrences").alias("size"))
        .filter(col("size") >= min_rows)
    )
    medians = _with_lower_median(counts, "amount", group_sizes).withColumnRenamed(
        "amount", "median_amount"
    )

    deviations = lookup_join(
        counts, medians.drop("size"), "client_key", "inner"
    ).select(
        "client_key", abs_deviation.alias("median_deviation"), "amount", "occurrences"
    )
    client_stats = _with_lower_median(
        checkpoint_to_shared_dir(deviations),
        "median_deviation",
        medians,
        ties=["amount"],
    )
    return (
        lookup_join(
            candidates,
            client_stats.filter(col("median_deviation") > 0),
            "client_key",
            "inner",
        )
        .filter(abs_deviation > col("median_deviation") * mad_threshold)
        .select(
            "row_id",
            "invoice_no",
            "client_key",
            "amount",
            "median_amount",
            "median_deviation",
        )
    )


def _with_lower_median(
    counts: DataFrame, value_col: str, group_sizes: DataFrame, ties: Sequence[str] = ()
) -> DataFrame:
    """Add each client's lower median to `group_sizes`: the `value_col` at position ceil(size / 2) in `counts`."""
    ranked = with_running_totals(
        counts,
        order=[value_col, *ties],
        group=["client_key"],
        reached=col("occurrences"),
    )
    median_position = shiftright(col("size") + 1, 1)
    return checkpoint_to_shared_dir(
        lookup_join(ranked, group_sizes, "client_key", "inner")
        .filter(
            median_position.between(
                col("reached") - col("occurrences") + 1, col("reached")
            )
        )
        .select(*group_sizes.columns, value_col)
    )


def monetary_unit_sample(invoices: DataFrame, num_points: int) -> DataFrame:
    """Sample rows at `num_points` evenly spaced points along the running total of positive amounts.

    Sampling points are first assigned to blocks of consecutive rows. Only the selected blocks, at most
    `num_points`, are shuffled to compute row-level running totals.
    """
    amount = col("amount")
    cumulative = col("cumulative_amount").cast(TOTAL_TYPE)
    grand_total = col("overall")

    def count_points_up_to(position: Column) -> Column:
        # Point k lies at (2k - 1) * grand_total / (2 * num_points). Solving for k keeps the arithmetic exact.
        return integer_divide(
            position * (2 * num_points) + grand_total, grand_total * 2
        )

    hits = (
        count_points_up_to(cumulative) - count_points_up_to(cumulative - amount)
    ).cast("int")
    population = invoices.filter(amount > 0).withColumn(
        "block", shiftright("row_id", _BLOCK_BITS)
    )
    block_totals = checkpoint_to_shared_dir(
        population.groupBy("block").agg(total(amount).alias("amount"))
    )
    running_totals = with_running_totals(
        block_totals, order=["block"], cumulative_amount=amount
    )
    sampled_blocks = (
        cross_join_single_row(
            running_totals, block_totals.agg(total(amount).alias("overall"))
        )
        .filter(hits > 0)
        .select("block", (cumulative - amount).alias("before_block"), "overall")
    )
    window = Window.partitionBy("block").orderBy("row_id")
    return (
        population.join(broadcast(sampled_blocks), "block")
        .withColumn(
            "cumulative_amount",
            (col("before_block") + F.sum(amount).over(window)).cast(TOTAL_TYPE),
        )
        .select(
            "row_id", "invoice_no", "amount", "cumulative_amount", hits.alias("hits")
        )
        .filter(col("hits") > 0)
    )


def correction_chains(invoices: DataFrame) -> DataFrame:
    """Trace credit notes and corrections to their original invoice and compute each chain's net amount."""
    parent_no = first_match("description", AMENDED_NUMBER, 1).try_cast("long")
    deduped = checkpoint_to_shared_dir(
        ledger.deduplicate_invoices(
            invoices.withColumn("parent", parent_no), "parent", "amount"
        )
    )
    corrections = deduped.filter(col("parent") < col("invoice_no")).withColumnRenamed(
        "invoice_no", "node"
    )
    parents = deduped.select(
        col("invoice_no").alias("parent"), col("amount").alias("parent_amount")
    )
    edges = staged(lookup_join(corrections, parents, "parent", "inner"))

    children = edges.join(graph.find_roots(edges), "node")
    root_amount = F.max(when(col("depth") == 1, col("parent_amount")))
    chains = children.groupBy("root").agg(
        coalesce_to_zero(total("amount") + coalesce_to_zero(root_amount)).alias(
            "net_amount"
        )
    )
    originals = chains.withColumns({"node": col("root"), "depth": lit(0)})
    return (
        lookup_join(children, chains, "root")
        .unionByName(originals, allowMissingColumns=True)
        .select("node", "parent", "root", "depth", "net_amount")
        .toDF("invoice_no", "parent_no", "root_no", "depth", "net_amount")
    )


def repeated_statement_files(lines: DataFrame) -> DataFrame:
    """Find statement files that duplicate an earlier file's lines in the same order.

    File contents are never reassembled. A cheap, order-independent checksum first rules out unique files. The
    rest are fingerprinted by summing the SHA-256 digests of their lines, each hashed with its position.
    """
    checksums = lines.groupBy("file_name").agg(
        xxhash64(count("*"), bit_xor(xxhash64("line"))).alias("checksum")
    )
    candidate_files = lookup_join(
        checksums, repeated(checksums, "checksum"), "checksum", "inner"
    ).select("file_name")
    candidate_lines = checkpoint_to_shared_dir(
        lookup_join(lines, candidate_files, "file_name", "inner")
    )

    # Sum four 60-bit parts of the digest separately to avoid overflow.
    digest_parts = (
        conv(substring("digest", 1 + 15 * i, 15), 16, 10).cast("decimal(19,0)")
        for i in range(4)
    )
    fingerprints = checkpoint_to_shared_dir(
        with_row_number(
            candidate_lines, "position", order=["line_no"], group=["file_name"]
        )
        .withColumn("digest", sha2(concat_ws(":", "position", "line"), 256))
        .groupBy("file_name")
        .agg(
            concat_ws(",", *map(F.sum, digest_parts)).alias("content"),
            F.min("received_at").alias("received_at"),
            count("*").alias("line_count"),
        )
    )
    originals = fingerprints.groupBy("content").agg(
        F.min(struct("received_at", "file_name"))["file_name"].alias("original_file")
    )
    return (
        lookup_join(fingerprints, originals, "content")
        .filter(col("file_name") != col("original_file"))
        .select("file_name", "original_file", "line_count")
    )
