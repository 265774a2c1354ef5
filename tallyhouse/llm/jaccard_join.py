"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle width
has one shingle containing all its words. A null or blank text has no shingles and matches nothing. Shingles are
compared by 64-bit hashes.

Similar pairs are found by a T-occurrence search (`divide_skip`) within size-bounded cells. The preceding steps
only generate candidates, and none of them introduces false negatives:

1. Deduplicate identical sets, so exact duplicates add no cost.
2. Use a sketch of each set's smallest hashes to prune sets with too many unshared shingles.
3. Apply prefix filtering, with shingles ordered by ascending frequency. Similar sets share a prefix shingle and
   land in its bucket (`hub`), identified by the first set that indexes it. Frequently repeated lines and passages
   sort last, so they generate no candidates.
4. Split oversized buckets into a grid of cells.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyhouse.llm.divide_skip import find_similar_pairs
from tallyhouse.llm.frames import document_key, map_chunks, materialize
from tallyhouse.llm.text import as_bytes, to_list_array, hash_windows, hash_words
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.lookup import salted_lookup_join
from tallyhouse.operators.ranking import first_per_key

# Performance tuning parameters. They never affect the result.
SIEVE_MARGIN = 6
SKETCH_MARGIN_DIVISOR = 16
MAX_RARE_FREQUENCY = 2
SHINGLES_PER_BLOCK = 100_000
# Comparing all pairs of blocks replicates each set once per block, so those searches scale up the block size.
FULL_GRID_FACTOR = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the unrounded Jaccard similarity of their `width`-word shingles reaches `threshold`."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.exact <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def exact(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def jaccard_components(
    documents_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Duplicate rows and rows sharing an id are all retained. `component_id` is null only if the component has no
    non-null id. Columns other than `doc_id` and `text` are ignored.
    """
    return _with_representatives(documents_df, config).select(
        "doc_id",
        "n_shingles",
        F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, with all its columns.

    Texts without words are kept. Rows with the same id and text are deduplicated, with the other columns as tiebreaker.
    """
    duplicates_df = (
        _with_representatives(documents_df, config)
        .filter(F.col("key") != F.col("leader.key"))
        .select("key")
    )
    keyed_df = documents_df.select(
        document_key().alias("key"), F.struct("*").alias("row")
    )
    deduped_df = first_per_key(
        keyed_df, ["key"], [F.col("row").dropFields("text").cast("string")]
    )
    return deduped_df.join(
        materialize(duplicates_df, "duplicates").hint("shuffle_hash"), "key", "anti"
    ).select("row.*")


def jaccard_pairs(
    documents_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar set pairs (`left_id`, `right_id`, `jaccard`) and each row's set (`doc_id`, `set_id`).

    Each distinct set is identified by its smallest document id, so exact duplicates aren't expanded into pairs.
    A cluster of n near-duplicates still yields O(n^2) pairs; `jaccard_components` avoids that.
    """
    sketches_df, sets_df, members_df = _prepare_join_inputs(documents_df, config)
    edges_df = _search_buckets(
        members_df,
        sets_df,
        config,
        FULL_GRID_FACTOR * SHINGLES_PER_BLOCK,
        spanning=False,
    ).distinct()
    distinct_df = _distinct_sets(sketches_df)
    for side in ("probe", "match"):
        lookup_df = distinct_df.select(
            F.col("set_id").alias(side), F.col("leader.doc_id").alias(f"{side}_id")
        )
        edges_df = edges_df.join(lookup_df, side)
    id_cols = "probe_id", "match_id"
    pairs_df = edges_df.select(
        F.least(*id_cols).alias("left_id"),
        F.greatest(*id_cols).alias("right_id"),
        "jaccard",
    )
    membership_df = salted_lookup_join(
        sketches_df.drop("sketch"),
        distinct_df,
        ["digest", "n_shingles"],
        spread_by="row_id",
    )
    return pairs_df, membership_df.select(
        "doc_id", F.coalesce("leader.doc_id", "doc_id").alias("set_id")
    )


def _with_representatives(
    documents_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each row's summary with its component's representative in `leader` (null for a text without words)."""
    sketches_df, sets_df, members_df = _prepare_join_inputs(documents_df, config)
    components_df = materialize(
        _with_component(
            _distinct_sets(sketches_df), _find_components(members_df, sets_df, config)
        ),
        "components",
    )
    representatives_df = (
        components_df.groupBy("component")
        .agg(F.min("leader").alias("leader"))
        .hint("merge")
    )
    lookup_df = salted_lookup_join(
        components_df.drop("leader"),
        representatives_df,
        ["component"],
        spread_by="set_id",
    ).select("digest", "leader")
    return salted_lookup_join(
        sketches_df.drop("sketch"), lookup_df, ["digest"], spread_by="row_id"
    )


def _distinct_sets(sketches_df: DataFrame) -> DataFrame:
    """Return the distinct non-empty sets, each with its first row as `leader` and that row's id as `set_id`."""
    sets_df = (
        sketches_df.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(F.min(_row_order()).alias("leader"))
    )
    return sets_df.withColumn("set_id", F.col("leader.row_id"))


def _row_order() -> Column:
    """Build a sort key that orders rows by `doc_id`, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "row_id"
    )


def _prepare_join_inputs(
    documents_df: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the per-row sketches, the distinct candidate sets, and the candidates' bucket assignments."""
    texts_df = documents_df.select(
        F.col("doc_id").cast("long"), document_key().alias("key"), "text"
    )
    sketches_df = materialize(
        _compute_sketches(texts_df, config).withColumn(
            "row_id", F.monotonically_increasing_id()
        ),
        "sketches",
    )
    sets_df = _compute_candidate_shingles(
        texts_df,
        materialize(_filter_candidate_sets(sketches_df, config), "suspects"),
        config,
    )
    return sketches_df, sets_df, materialize(_assign_buckets(sets_df, config), "hubs")


def _shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the distinct shingle hashes in ascending order."""
    word_hashes = hash_words(text.lower().split())
    shingles = np.sort(
        hash_windows(word_hashes, max(min(width, len(word_hashes)), 1)).view(np.int64)
    )
    return shingles[np.append(True, shingles[1:] != shingles[:-1])[: len(shingles)]]


def _compute_sketches(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    threshold = config.exact

    def get_sketch_size(set_size: int) -> int:
        return (
            set_size
            - math.ceil(threshold * set_size)
            + SIEVE_MARGIN
            + set_size // SKETCH_MARGIN_DIVISOR
        )

    def sketch_chunk(chunk: pa.RecordBatch) -> dict:
        shingle_sets = [
            _shingle_set(text, config.width) for text in as_bytes(chunk["text"])
        ]
        sketches = [
            shingles[: get_sketch_size(len(shingles))] for shingles in shingle_sets
        ]
        return {
            "doc_id": chunk["doc_id"],
            "key": chunk["key"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
            "sketch": to_list_array(
                np.concatenate(sketches), [len(sketch) for sketch in sketches]
            ),
        }

    return map_chunks(
        texts_df,
        sketch_chunk,
        "doc_id long, key string, n_shingles long, digest binary, sketch array<long>",
    )


def _max_unshared_shingles(min_share: Fraction) -> Column:
    """Return how many unshared shingles a set can have while `min_share` of it still overlaps another set."""
    return F.expr(
        f"n_shingles * {min_share.denominator - min_share.numerator} div {min_share.denominator}"
    )


def _filter_candidate_sets(
    sketches_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the distinct sets that may have a match, each with the `key` of a representative row.

    A sketch's length exceeds its set's maximum number of unshared shingles by a margin, so the sketches of similar
    sets share at least the smaller set's margin, or their entire overlap. The margin grows with set size because
    long texts share many shingles with others by chance.
    """
    distinct_df = first_per_key(
        sketches_df.filter(F.col("n_shingles") > 0), ["digest"], [_row_order()]
    )
    by_shingle = distinct_df.select(
        "row_id", F.explode("sketch").alias("shingle")
    ).groupBy("shingle")
    unshared_df = by_shingle.agg(
        F.min("row_id").alias("set_id"), F.count("*").alias("holders")
    ).filter(F.col("holders") == 1)
    unshared_counts_df = unshared_df.groupBy("set_id").agg(F.count("*").alias("own"))
    with_counts_df = _distinct_sets(sketches_df).join(
        unshared_counts_df.hint("shuffle_hash"), "set_id", "left"
    )
    max_unshared = _max_unshared_shingles(config.exact)
    candidates_df = with_counts_df.filter(
        F.zeroifnull("own")
        <= max_unshared + F.ceil(max_unshared / SKETCH_MARGIN_DIVISOR)
    )
    return candidates_df.select("set_id", "leader.key")


def _compute_candidate_shingles(
    texts_df: DataFrame, candidates_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Recompute `shingles` for the candidates, since storing every document's set would take twice the corpus size."""

    def shingle_chunk(chunk: pa.RecordBatch) -> dict:
        shingle_sets = [
            _shingle_set(text, config.width) for text in as_bytes(chunk["text"])
        ]
        sizes = [len(shingles) for shingles in shingle_sets]
        return {
            "set_id": chunk["set_id"],
            "n_shingles": sizes,
            "shingles": to_list_array(np.concatenate(shingle_sets), sizes),
        }

    candidate_texts_df = texts_df.join(
        candidates_df.hint("shuffle_hash"), "key"
    ).select("set_id", "text")
    sets_df = materialize(
        map_chunks(
            candidate_texts_df,
            shingle_chunk,
            "set_id long, n_shingles long, shingles array<long>",
        ),
        "shingle-sets",
    )
    has_duplicates = sets_df.count() > candidates_df.count()
    return (
        materialize(first_per_key(sets_df, ["set_id"], ["set_id"]), "shingle-sets")
        if has_duplicates
        else sets_df
    )


def _assign_buckets(sets_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign sets to buckets, returning `hub`, `set_id`, `n_shingles` and the `probes` and `indexed` role flags.

    Only the larger set of a pair probes for the other. The smaller one must then share 2t / (1 + t) of its
    shingles, so its index prefix is shorter than its probe prefix.
    """
    threshold = config.exact
    rare_first = F.coalesce(
        F.concat(F.array_except("shingles", "common"), "common"), "shingles"
    )
    prefix = F.slice(rare_first, 1, (_max_unshared_shingles(threshold) + 1).cast("int"))
    with_frequent_df = sets_df.join(
        _find_frequent_shingles(sets_df).hint("shuffle_hash"), "set_id", "left"
    )
    postings_df = with_frequent_df.select(
        "set_id", "n_shingles", F.posexplode(prefix).alias("place", "shingle")
    )
    is_indexed = F.col("place") <= _max_unshared_shingles(
        2 * threshold / (1 + threshold)
    )
    postings_df = materialize(
        postings_df.withColumn("indexed", is_indexed).drop("place"), "prefixes"
    )

    bucket_id = F.min(F.when(F.col("indexed"), F.col("set_id")))
    buckets_df = postings_df.groupBy("shingle").agg(
        bucket_id.alias("hub"), F.count("*").alias("holders")
    )
    buckets_df = buckets_df.filter(
        F.col("hub").isNotNull() & (F.col("holders") > 1)
    ).hint("merge")
    assigned_df = salted_lookup_join(
        postings_df, buckets_df, ["shingle"], spread_by="set_id", how="inner"
    )
    members_df = assigned_df.groupBy("hub", "set_id", "n_shingles").agg(
        F.max("indexed").alias("indexed")
    )
    return members_df.withColumns({"probes": F.lit(True), "grid": F.lit(0)})


def _find_frequent_shingles(sets_df: DataFrame) -> DataFrame:
    """Return each set's shingles that occur in more than MAX_RARE_FREQUENCY sets, by ascending frequency."""
    postings_df = sets_df.select("set_id", F.explode("shingles").alias("shingle"))
    counts_df = materialize(
        postings_df.groupBy("shingle")
        .count()
        .filter(F.col("count") > MAX_RARE_FREQUENCY),
        "shingle-counts",
    )
    frequent_df = salted_lookup_join(
        postings_df,
        counts_df.hint("shuffle_hash"),
        ["shingle"],
        spread_by="set_id",
        how="inner",
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "shingle")))
    return frequent_df.groupBy("set_id").agg(by_frequency["shingle"].alias("common"))


def _find_components(
    members_df: DataFrame, sets_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find connected components of similar sets without comparing all pairs in a large near-duplicate cluster.

    The first pass indexes one block per bucket, which covers most buckets fully and connects most of a large cluster.
    The second pass covers the remaining pairs, except those with both sets in the bucket's largest component.
    """
    block_counts_df = members_df.groupBy("hub").agg(
        _num_blocks("indexed", SHINGLES_PER_BLOCK).alias("blocks")
    )
    members_df = salted_lookup_join(
        members_df, block_counts_df, ["hub"], spread_by="set_id"
    )
    in_first_block = (F.col("set_id") == F.col("hub")) | (
        F.pmod(F.xxhash64("set_id", "hub"), F.col("blocks")) == 0
    )
    first_pass_df = members_df.withColumn("indexed", F.col("indexed") & in_first_block)
    components_df = connected_components(
        _search_buckets(first_pass_df, sets_df, config, SHINGLES_PER_BLOCK).drop(
            "jaccard"
        )
    )

    oversized_df = members_df.filter(F.col("blocks") > 1).withColumn(
        "indexed", F.col("indexed") & ~in_first_block
    )
    oversized_df = materialize(
        _with_component(oversized_df, components_df), "crowded-hubs"
    )
    sizes_df = oversized_df.groupBy("hub", "component").count()
    largest_df = sizes_df.groupBy("hub").agg(
        F.max(F.struct("count", "component"))["component"].alias("bulk")
    )
    with_largest_df = salted_lookup_join(
        oversized_df, largest_df, ["hub"], spread_by="set_id"
    )
    outside_largest = F.col("component") != F.col("bulk")
    if with_largest_df.filter(outside_largest).isEmpty():
        return components_df
    all_vs_rest_df = with_largest_df.withColumn(
        "indexed", F.col("indexed") & outside_largest
    )
    rest_vs_largest_df = with_largest_df.withColumns(
        {
            "probes": outside_largest,
            "indexed": F.col("indexed") & ~outside_largest,
            "grid": F.lit(1),
        }
    )
    second_pass_df = all_vs_rest_df.unionByName(rest_vs_largest_df)
    remaining_edges_df = _search_buckets(
        second_pass_df, sets_df, config, FULL_GRID_FACTOR * SHINGLES_PER_BLOCK
    )
    return connected_components(components_df.union(remaining_edges_df.drop("jaccard")))


def _with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    joined_df = df.join(
        components_df.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    return joined_df.withColumn("component", F.coalesce("component", "set_id"))


def _num_blocks(role_col: str, block_size: int) -> Column:
    """Return the number of blocks needed for a bucket's sets flagged by `role_col`, or null if there are none.

    A block fits about `block_size` shingles, but no fewer than eight sets. Tiny sets count as 50 shingles.
    """
    weight = F.least(F.greatest("n_shingles", F.lit(50)), F.lit(block_size // 8))
    return F.ceil(F.sum(F.when(F.col(role_col), weight)) / block_size)


def _search_buckets(
    members_df: DataFrame,
    sets_df: DataFrame,
    config: SimilarityConfig,
    block_size: int,
    spanning: bool = True,
) -> DataFrame:
    """Find similar pairs in each bucket by comparing every block of probes with every block of indexed sets."""
    grid_keys = ["hub", "grid"]
    shapes_df = members_df.groupBy(*grid_keys).agg(
        _num_blocks("probes", block_size).alias("rows"),
        _num_blocks("indexed", block_size).alias("columns"),
    )
    with_shape_df = salted_lookup_join(
        members_df, shapes_df.dropna(), grid_keys, spread_by="set_id", how="inner"
    )
    grid_row, grid_column = (
        F.pmod(F.xxhash64("set_id"), F.col(size_col))
        for size_col in ("rows", "columns")
    )
    row_cells = F.sequence(
        grid_row * F.col("columns"), (grid_row + 1) * F.col("columns") - 1
    )
    column_cells = F.sequence(
        grid_column, F.col("rows") * F.col("columns") - 1, F.col("columns")
    )
    cells = F.array_union(
        F.when(F.col("probes"), row_cells).otherwise(F.array()),
        F.when(F.col("indexed"), column_cells).otherwise(F.array()),
    )
    assignments_df = with_shape_df.withColumn("cell", F.explode(cells)).select(
        *grid_keys,
        "cell",
        "set_id",
        (F.col("probes") & (F.expr("cell div columns") == grid_row)).alias("probes"),
        (F.col("indexed") & (F.col("cell") % F.col("columns") == grid_column)).alias(
            "indexed"
        ),
    )

    def search_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("n_shingles", "ascending"), ("set_id", "ascending")])
        set_ids = cell["set_id"].to_numpy()
        sizes = cell["n_shingles"].to_numpy()
        shingle_sets = np.split(
            cell["shingles"].combine_chunks().flatten().to_numpy(),
            np.cumsum(sizes)[:-1],
        )
        probes, indexed = (
            np.flatnonzero(cell[role_col].to_numpy())
            for role_col in ("probes", "indexed")
        )
        pairs = list(
            find_similar_pairs(shingle_sets, probes, indexed, config.exact, spanning)
        )
        probe, match, overlap = np.array(pairs, np.int64).reshape(-1, 3).T
        jaccard = overlap / (sizes[probe] + sizes[match] - overlap)
        return pa.table(
            {"probe": set_ids[probe], "match": set_ids[match], "jaccard": jaccard}
        )

    cell_sets_df = sets_df.select("set_id", "n_shingles", "shingles").join(
        assignments_df.hint("shuffle_hash"), "set_id"
    )
    edges_df = cell_sets_df.groupBy(*grid_keys, "cell").applyInArrow(
        search_cell, "probe long, match long, jaccard double"
    )
    # Materialize here because another Python step in the same stage would double the Python workers per executor.
    return materialize(edges_df, "links")
