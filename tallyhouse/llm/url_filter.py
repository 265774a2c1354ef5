"""Match URLs against any number of allow and block rules, using a sort-merge range join.

With its labels reversed, a host's key is a prefix of the keys of all its subdomains, and in sorted order the keys
that share a prefix form one interval. Rules and URLs are therefore sorted together and scanned once, with a stack
of the open nested intervals. One scan finds each URL's matching rule hosts, and a second finds the matching path
rules for each of those hosts. Neither side is broadcast, and a skewed host is split across as many tasks as needed.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.llm.frames import materialize
from tallyhouse.operators.ordering import (
    BLOCK_COLUMN,
    SEQUENCE_COLUMN,
    sort_with_sequence,
)

ALLOW, BLOCKED = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, bare_hosts: bool = False
) -> DataFrame:
    """Return each page's `page_id`, the `host` and `path` of its `url`, and the best matching `rule` and `verdict`.

    The host runs from the first "://" to a "/", "?" or "#", with A-Z lowercased. `bare_hosts` also strips any
    user info, port and trailing dot. A null URL or one without "://" has an empty host and path.

    `rules` has `host`, `path` and `verdict` columns. A rule matches its host and all subdomains by path prefix; a
    null or empty host or path is a wildcard. The longest rule wins, then the longer host, then "block" over "allow".
    Rules without a verdict are ignored. If no rule matches, `rule` is null and the verdict is `default`.
    Duplicate pages and pages with a null ID are kept as separate rows, and other columns are ignored.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    host = _ascii_lower(
        F.regexp_replace(host, r"(?s)^.*@|\.?(:[0-9]*)?\z", "") if bare_hosts else host
    )
    row_id = F.monotonically_increasing_id()
    parsed = pages.select(
        "page_id", host.alias("host"), path.alias("path"), row_id.alias("row")
    )

    host = _ascii_lower(F.coalesce("host", F.lit("")))
    path = F.coalesce("path", F.lit(""))
    rules = rules.filter(F.col("verdict").isNotNull()).groupBy(
        host.alias("host"), path.alias("path")
    )
    rules = rules.agg(F.max("verdict").alias("verdict"))
    rule = F.concat("host", "path")
    priority = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("depth"),
        rule.alias("rule"),
        "verdict",
    )

    rule_hosts = rules.select(
        _reversed_host_key().alias("key"), _reversed_host_key().alias("value")
    ).distinct()
    host_matches = join_matching_prefixes(
        materialize(parsed, "urls").withColumn("key", _reversed_host_key()), rule_hosts
    )
    exploded_hosts = host_matches.withColumn("ruled", F.explode_outer("values"))
    path_matches = join_matching_prefixes(
        exploded_hosts.select(
            *parsed.columns, _path_key(F.coalesce("ruled", F.lit(""))).alias("key")
        ),
        rules.select(
            _path_key(_reversed_host_key()).alias("key"), priority.alias("value")
        ),
    )
    best_matches = path_matches.groupBy(*parsed.columns).agg(
        F.max(F.array_max("values")).alias("best")
    )
    verdict = F.coalesce("best.verdict", F.lit(default))
    return best_matches.select(
        "page_id", "host", "path", "best.rule", verdict.alias("verdict")
    )


def join_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Replace each point's `key` with the `values` of all matching prefixes, ordered from shortest to longest.

    `prefixes` has a unique `key` and a `value`. Points with equal keys differ in `row`, which lets the sort split
    them across blocks. Only the prefix stacks open at block boundaries are collected to the driver, and their
    depth is bounded by the key length.
    """
    combined = points.unionByName(prefixes, allowMissingColumns=True).withColumn(
        "key", F.col("key").cast("binary")
    )
    ordered = sort_with_sequence(combined, ["key", F.asc_nulls_first("row")])
    prefix_rows = ordered.filter(F.col("row").isNull()).select(
        "key", "value", BLOCK_COLUMN, SEQUENCE_COLUMN
    )
    open_prefixes = (
        prefix_rows.mapInArrow(_find_open_prefixes, prefix_rows.schema)
        .toArrow()
        .sort_by(SEQUENCE_COLUMN)
        .to_pylist()
    )

    stack, stack_after_block = [], {-1: []}
    for prefix in open_prefixes:
        _pop_closed_intervals(stack, prefix["key"]).append(
            (prefix["key"], prefix["value"])
        )
        stack_after_block[prefix[BLOCK_COLUMN]] = list(stack)
    stacks_bc = points.sparkSession.sparkContext.broadcast(stack_after_block)
    columns = [name for name in points.columns if name != "key"]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = None
        for batch in batches:
            if stack is None:
                stack = list(
                    stacks_bc.value[
                        max(
                            block
                            for block in stacks_bc.value
                            if block < batch[BLOCK_COLUMN][0].as_py()
                        )
                    ]
                )
            point_mask = pc.is_valid(batch["row"])
            prefix_values = iter(
                batch["value"].filter(pc.invert(point_mask)).to_pylist()
            )
            matches = []
            for key, is_point in zip(batch["key"].to_pylist(), point_mask.to_pylist()):
                _pop_closed_intervals(stack, key)
                if is_point:
                    matches.append([value for _, value in stack])
                else:
                    stack.append((key, next(prefix_values)))
            matches_array = pa.array(matches, pa.list_(batch["value"].type))
            yield batch.select(columns).filter(point_mask).append_column(
                "values", matches_array
            )

    schema = StructType([ordered.schema[name] for name in columns])
    return ordered.mapInArrow(
        scan_partition,
        schema.add("values", ArrayType(ordered.schema["value"].dataType)),
    )


def _pop_closed_intervals(stack: list[tuple], key: bytes) -> list[tuple]:
    """Pop the intervals that end before `key` in place and return the stack."""
    while stack and not key.startswith(stack[-1][0]):
        stack.pop()
    return stack


def _find_open_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Return the prefixes in a block that may also match keys in later blocks."""
    stack = []
    for batch in batches:
        for index, key in enumerate(batch["key"].to_pylist()):
            _pop_closed_intervals(stack, key).append((key, batch, index))
    return (batch.slice(index, 1) for _, batch, index in stack)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _reversed_host_key() -> Column:
    """`com.example.www.` for `www.example.com`. The last dot keeps `example.com` from fitting `examples.com`."""
    reversed_host = F.concat(
        F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit(".")
    )
    return F.when(F.col("host") == "", "").otherwise(reversed_host)


def _path_key(host_key: Column) -> Column:
    return F.concat(host_key, F.lit("/"), "path")
