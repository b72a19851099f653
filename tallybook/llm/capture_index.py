"""Build a global index of captures, ordered by URL key and timestamp, using an external merge sort.

Each task sorts its partition into a run. The data is then range-partitioned into partitions of bounded size, and
each partition merges its segments of the runs with a loser tree. A range boundary can fall within one URL's history,
so even a URL with a third of all captures does not cause partition skew.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substr,
    substring,
    when,
)

from tallybook.llm.columns import let
from tallybook.session import get_parallelism, staged

CAPTURES_PER_RANGE = 100_000

INDEX_ORDER = ("url_key", "timestamp", "record_id")

Item = TypeVar("Item")


def merge_index(
    captures_df: DataFrame, range_captures: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Add `url_key` and a 14-digit `timestamp` to the captures and sort them globally by `INDEX_ORDER`.

    Each URL's history is contiguous and oldest first. `index_position` is monotonically increasing but not
    consecutive. Ties are broken by `record_id`. A null `url`, `date` or `record_id` is treated as empty and sorts
    first, and duplicate rows stay adjacent. Other columns pass through unless they share a name with an added column.
    Empty input produces empty output.
    """
    timestamp = substring(regexp_replace("date", "[^0-9]", ""), 1, 14)
    keyed_df = captures_df.withColumns(
        {"url_key": url_key(col("url")), "timestamp": timestamp}
    )
    runs_df = staged(
        keyed_df.fillna("", list(INDEX_ORDER)).sortWithinPartitions(*INDEX_ORDER)
    )
    num_partitions = max(
        get_parallelism(captures_df.sparkSession), -(-runs_df.count() // range_captures)
    )
    partitioned_df = runs_df.repartitionByRange(num_partitions, *INDEX_ORDER).select(
        struct("*").alias("capture")
    )
    merged_df = partitioned_df.mapInArrow(_merge_range, partitioned_df.schema).select(
        "capture.*"
    )
    return merged_df.withColumn("index_position", monotonically_increasing_id())


def url_key(url: Column) -> Column:
    """The sort-friendly form of a URL: `https://www.Example.com/a?z=1&b=2#top` gives `com,example)/a?b=2&z=1`.

    It is in lower case and drops scheme, user, `www`, default port and fragment. Text without a host is only put in
    lower case.
    """
    pattern = (
        r"(?s)\A[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?"
        r"(?:www\d*\.)?([^/?#]*?)(?::80|:443|(:\d+))?"
        r"(/[^?#]*)?(?:\?([^#]*))?(?:#|\z)"
    )

    def build_key(lower_url: Column) -> Column:
        host, port, path, query = (
            regexp_extract(lower_url, pattern, group) for group in range(1, 5)
        )
        sorted_query = array_join(sort_array(split(query, "&")), "&")
        base_key = concat(
            array_join(reverse(split(host, r"\.")), ","),
            port,
            lit(")/"),
            substr(path, lit(2)),
        )
        return when(
            host != "", concat_ws("?", base_key, nullif(sorted_query, lit("")))
        ).otherwise(lower_url)

    return let(lower(url), build_key)


def loser_tree_merge(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge k sorted runs with about log2(k) comparisons per item. Runs must not contain None.

    The runs are the leaves of a tournament tree whose internal nodes store the loser of each comparison. When the
    winning run advances to its next item, only the comparisons on the path from that leaf to the root are repeated.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    k = len(iterators)

    def has_smaller_head(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in reversed(range(1, k)):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if has_smaller_head(right, left) else (left, right)
        )

    winner = winners[1] if k else None
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = winner + k
        while node := node // 2:
            if has_smaller_head(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _merge_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted runs in one range partition.

    Runs arrive concatenated in arbitrary order, so a new run starts wherever the sort key decreases.
    """
    if batches := list(batches):
        captures = pa.Table.from_batches(batches)
        key_columns = (
            pc.struct_field(captures["capture"], name).to_pylist()
            for name in INDEX_ORDER
        )
        keys = list(zip(*key_columns, range(len(captures))))
        run_starts = [row for row in range(1, len(keys)) if keys[row] < keys[row - 1]]
        runs = [keys[start:end] for start, end in pairwise([0, *run_starts, len(keys)])]
        yield from captures.take(
            [key[-1] for key in loser_tree_merge(runs)]
        ).to_batches()
