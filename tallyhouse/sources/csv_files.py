"""Read CSV files of any size in parallel, using the parsing rules in `csv_text`.

Spark's CSV reader uses one task per file when quoted fields may contain line breaks. This reader always splits
files at line feeds. A line feed ends a record only outside quotes, and each line preserves, toggles or resets the
quote state. Each split can therefore be summarised by its transitions from the two possible start states, and one
summary row per split is enough to compute the start state of every split.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import csv_text
from tallyhouse.session import checkpoint, work_folder
from tallyhouse.sources.folders import write_table

# Pickle this module's functions by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of leading cells stored as separate columns, which compress better than the array holding the rest.
NUM_CELL_COLUMNS = 8
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class UnclosedQuoteError(ValueError):
    """Raised when a file ends inside a quoted field."""


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Parse all records in a file or folder, including header lines, and persist them in the checkpoint directory.

    `cells` holds the field values and `width` the field count. Sorting by `file`, `split` and the unique `row`
    restores file order. Empty lines are skipped.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("text"),
    )
    opens_quote = csv_text.has_unclosed_quote(F.col("text"))
    if lines_df.filter(opens_quote).isEmpty():
        return _parse_cells(lines_df)

    keeps_quote_open = csv_text.has_unclosed_quote(F.concat(F.lit('"'), "text"))
    # Checkpoint so that both passes see the same splits, whose size otherwise depends on the number of cores.
    flagged_df = checkpoint(
        lines_df.withColumns({"opens": opens_quote, "stays_open": keeps_quote_open})
    )
    start_states = spark.sparkContext.broadcast(_compute_split_start_states(flagged_df))
    fragment_schema = (
        "file string, split long, row long, text string, record long, whole boolean"
    )
    fragments_df = checkpoint(
        flagged_df.mapInArrow(partial(_join_lines, start_states), fragment_schema)
    )

    sorted_fragments = F.sort_array(F.collect_list(F.struct("split", "row", "text")))
    reassembled_df = (
        fragments_df.filter(~F.col("whole"))
        .groupBy("file", "record")
        .agg(F.array_join(sorted_fragments["text"], "\n"))
    )
    records_df = (
        fragments_df.filter("whole")
        .select("file", "record", "text")
        .union(reassembled_df)
    )
    return _parse_cells(
        records_df.select(
            "file",
            F.lit(0).cast("long").alias("split"),
            F.col("record").alias("row"),
            "text",
        )
    )


def cell_at(index: int) -> Column:
    """Return the `read_records` cell at a zero-based index without reading all `cells`, or null if out of range."""
    return (
        F.col(f"cell_{index}")
        if index < NUM_CELL_COLUMNS
        else F.get("more_cells", index - NUM_CELL_COLUMNS)
    )


def _parse_cells(records_df: DataFrame) -> DataFrame:
    text = F.col("text")
    text_without_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    non_empty_df = records_df.filter(~text.isin("", "\r")).withColumn(
        "text", text_without_cr
    )
    parsed_df = non_empty_df.withColumn(
        "cells", csv_text.parse_field_values(text)
    ).withColumn("width", F.array_size("cells"))
    cell_columns = {
        f"cell_{index}": F.get("cells", index) for index in range(NUM_CELL_COLUMNS)
    }
    flattened_df = parsed_df.withColumns(
        cell_columns | {"more_cells": F.slice("cells", NUM_CELL_COLUMNS + 1, "width")}
    )
    stored_df = write_table(
        flattened_df.drop("text", "cells"),
        work_folder(records_df.sparkSession, "records"),
        **_PARQUET_OPTIONS,
    )
    return stored_df.withColumn(
        "cells", F.slice(F.concat(F.array(*cell_columns), "more_cells"), 1, "width")
    )


def _compute_split_start_states(
    flagged_df: DataFrame,
) -> dict[tuple[str, int], tuple[bool, int]]:
    """Return each split's initial quote state and the number of records completed before it."""
    summaries_df = flagged_df.drop("text").mapInArrow(
        _summarize_splits, "file string, split long, outcomes array<array<long>>"
    )
    start_states, record_count = {}, 0
    for file, summaries in groupby(sorted(summaries_df.collect()), itemgetter("file")):
        in_quotes = False
        for summary in summaries:
            start_states[file, summary.split] = in_quotes, record_count
            in_quotes, record_count = (
                bool(summary.outcomes[in_quotes][0]),
                record_count + summary.outcomes[in_quotes][1],
            )
        if in_quotes:
            raise UnclosedQuoteError(file)
    return start_states


def _summarize_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's `outcomes`: (final quote state, completed records) when starting outside and inside quotes."""
    for (file, split), split_batches in groupby(
        _group_by_split(batches), itemgetter(0)
    ):
        outcomes = [(0, 0), (1, 0)]
        for _, lines in split_batches:
            scans = [
                (_scan_quote_state(lines, bool(in_quotes)), record_count)
                for in_quotes, record_count in outcomes
            ]
            outcomes = [
                (int(ends_in_quotes[-1]), record_count + int((~ends_in_quotes).sum()))
                for ends_in_quotes, record_count in scans
            ]
        yield pa.RecordBatch.from_pylist(
            [{"file": file, "split": split, "outcomes": outcomes}]
        )


def _join_lines(
    beginnings: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate each record's lines. Records spanning batches or splits yield fragments with `whole` set to false."""
    for split_key, split_batches in groupby(_group_by_split(batches), itemgetter(0)):
        in_quotes, record_count = beginnings.value[split_key]
        for _, lines in split_batches:
            ends_in_quotes = _scan_quote_state(lines, in_quotes)
            start_offsets = np.flatnonzero(np.append(True, ~ends_in_quotes[:-1]))
            is_complete = np.ones(len(start_offsets), bool)
            is_complete[0] = not in_quotes
            is_complete[-1] &= not ends_in_quotes[-1]
            grouped_lines = pa.ListArray.from_arrays(
                np.append(start_offsets, len(lines)), lines["text"].cast(pa.string())
            )
            fragments = {
                name: lines[name].take(start_offsets)
                for name in ("file", "split", "row")
            }
            fragments |= {
                "text": pc.binary_join(grouped_lines, "\n"),
                "record": record_count + np.arange(len(start_offsets)),
                "whole": is_complete,
            }
            yield pa.record_batch(fragments)
            in_quotes = bool(ends_in_quotes[-1])
            record_count = record_count + int((~ends_in_quotes).sum())


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """Slice batches at split boundaries, since one task may read several small splits in sequence."""
    for batch in batches:
        is_boundary = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file", "split")
            )
        )
        start_offsets = np.flatnonzero(np.append(True, is_boundary)).tolist()
        for start, end in zip(start_offsets, [*start_offsets[1:], len(batch)]):
            yield (batch["file"][start].as_py(), batch["split"][start].as_py()), batch[
                start:end
            ]


def _scan_quote_state(lines: pa.RecordBatch, in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside quotes: the state at the last reset XOR the parity of toggles since."""
    opens_quote, keeps_quote_open = (
        np.append(in_quotes, lines[name]) for name in ("opens", "stays_open")
    )
    last_reset_index = np.maximum.accumulate(
        np.arange(len(opens_quote)) * (opens_quote == keeps_quote_open)
    )
    toggle_counts = np.cumsum(opens_quote & ~keeps_quote_open)
    return (
        opens_quote[last_reset_index]
        ^ ((toggle_counts - toggle_counts[last_reset_index]) % 2 == 1)
    )[1:]
