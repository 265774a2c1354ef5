"""Detect license notices in documents using only built-in DataFrame functions.

Texts are split into three-word shingles, ignoring case and punctuation. Templates are grouped by size, and for each
group a text is split into overlapping windows so that every occurrence fits entirely within one window. MinHash LSH
retrieves candidate templates for each window, which are then verified by exact containment: the fraction of the
template's shingles present in the window.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import document_key, materialize
from tallyhouse.llm.license_templates import CATEGORIES

SHINGLE_WORDS = 3
# Limit the size of the catalogue because it is broadcast.
MAX_CATALOGUE_SHINGLES = 250_000


class WindowConfig(NamedTuple):
    """Window settings for one template group.

    Each window is three strides long and must contain at least `needed` of the group's shingles to match.
    """

    stride: int
    needed: int
    bands: int


@dataclass(frozen=True)
class MatchConfig:
    """Matching settings. A window must contain at least a `containment` fraction of a template's shingles.

    Each LSH band has `rows_per_band` MinHashes. The number of bands is chosen so that even the least similar
    matching window is retrieved with probability `recall`.
    """

    containment: float = 0.85
    rows_per_band: int = 2
    recall: float = 0.9999

    def windows(self, stride: int, template_sizes: Sequence[int]) -> WindowConfig:
        """Return the window settings for templates with the given distinct shingle counts."""
        min_overlaps = {
            size: math.ceil(self.containment * size - 1e-9) for size in template_sizes
        }
        min_jaccard = min(
            overlap / (3 * stride + size - overlap)
            for size, overlap in min_overlaps.items()
        )
        num_bands = math.log1p(-self.recall) / math.log1p(
            -(min_jaccard**self.rows_per_band)
        )
        return WindowConfig(stride, min(min_overlaps.values()), math.ceil(num_bands))


def scan_licenses(
    documents: DataFrame, templates: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Detect the licenses in each document.

    Returns one row per input row with `doc_id`, `has_license`, the sorted `licenses`, the most restrictive
    `category` and the highest `containment`.

    `templates` has `license`, `category` and `text` columns, and a license may have several templates. A match is
    dropped if a larger match covers at least 90% of it, as BSD-3-Clause does for BSD-2-Clause; matches of equal size
    are both kept. Documents and templates whose text is null or shorter than three words never match. An unmatched
    document has no licenses, a null category and a containment of 0. Duplicate rows and rows with a null id are
    preserved, and other columns are ignored.
    """
    matches = _find_template_matches(documents, templates, config).groupBy(
        "key", "license", "category", "template"
    )
    matches = matches.agg(F.max(F.struct("containment", "shared")).alias("best"))
    doc_matches = matches.groupBy("key").agg(
        F.collect_list(F.struct("license", "category", "best.*")).alias("all")
    )

    def is_not_subsumed(match: Column) -> Column:
        def subsumes_match(other: Column) -> Column:
            uncovered = F.size(F.array_except(match["shared"], other["shared"]))
            return (F.size(other["shared"]) > F.size(match["shared"])) & (
                10 * uncovered <= F.size(match["shared"])
            )

        return ~F.exists("all", subsumes_match)

    def rank_category(match: Column) -> Column:
        return F.struct(
            F.array_position(F.lit(list(CATEGORIES)), match["category"]),
            match["category"].alias("name"),
        )

    maximal_matches = F.filter("all", is_not_subsumed)
    summary = doc_matches.select(
        "key",
        F.sort_array(F.array_distinct(maximal_matches["license"])).alias("licenses"),
        F.array_max(F.transform(maximal_matches, rank_category))["name"].alias(
            "category"
        ),
        F.array_max(maximal_matches["containment"]).alias("containment"),
    )
    doc_keys = documents.select("doc_id", document_key().alias("key"))
    return doc_keys.join(
        materialize(summary, "licenses").hint("merge"), "key", "left"
    ).select(
        "doc_id",
        F.col("licenses").isNotNull().alias("has_license"),
        F.coalesce("licenses", F.array()).alias("licenses"),
        "category",
        F.zeroifnull("containment").alias("containment"),
    )


def _find_template_matches(
    documents: DataFrame, templates: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the window-template pairs that meet the containment threshold, with their `shared` shingles."""
    catalogue = _prepare_templates(templates)
    sizes_by_stride = defaultdict(list)
    shingles_by_stride = defaultdict(set)
    for stride, template_shingles in catalogue.select("stride", "wanted").collect():
        sizes_by_stride[stride].append(len(template_shingles))
        shingles_by_stride[stride].update(template_shingles)
    window_configs = [
        config.windows(*group) for group in sorted(sizes_by_stride.items())
    ] or [WindowConfig(1, 1, 1)]
    num_bands = F.create_map(
        [F.lit(value) for cfg in window_configs for value in (cfg.stride, cfg.bands)]
    )[F.col("stride")]

    def explode_bands(df: DataFrame, shingles: str) -> DataFrame:
        with_signature = df.withColumn(
            "signature",
            _prevent_inlining(
                _lsh_band_hashes(F.col(shingles), num_bands, config.rows_per_band)
            ),
        )
        return with_signature.withColumn("band", F.explode("signature")).drop(
            "signature"
        )

    shingled = _with_shingles(documents.select(document_key().alias("key"), "text"))
    windows = _build_candidate_windows(shingled, window_configs, shingles_by_stride)
    lsh_index = explode_bands(catalogue, "wanted").select("stride", "band", "template")
    candidates = explode_bands(windows, "window").join(
        F.broadcast(lsh_index), ["stride", "band"]
    )
    pairs = (
        candidates.select("key", "window", "template")
        .distinct()
        .join(F.broadcast(catalogue), "template")
    )
    scored = pairs.withColumn("shared", F.array_intersect("wanted", "window"))
    scored = scored.withColumn("containment", F.size("shared") / F.size("wanted"))
    return scored.filter(F.col("containment") >= config.containment)


def _prepare_templates(templates: DataFrame) -> DataFrame:
    """Give each template an id, its distinct shingles (`wanted`) and a `stride` of at least half its length."""
    shingled = _with_shingles(
        templates.select("license", "category", "text").distinct()
    )
    stride = F.pow(
        2, F.greatest(F.ceil(F.log2(F.size("shingles"))) - 1, F.lit(0))
    ).cast("int")
    enriched = shingled.withColumns(
        {
            "template": F.monotonically_increasing_id(),
            "stride": stride,
            "wanted": F.array_distinct("shingles"),
        }
    )
    catalogue = materialize(enriched.drop("shingles"), "license-catalogue")
    if (
        catalogue.agg(F.zeroifnull(F.sum(F.size("wanted")))).first()[0]
        > MAX_CATALOGUE_SHINGLES
    ):
        raise ValueError(
            f"The templates have over {MAX_CATALOGUE_SHINGLES} shingles; scan for them in parts"
        )
    return catalogue


def _prevent_inlining(value: Column) -> Column:
    """Wrap an expression so that Catalyst can't inline it into filters and lambdas and evaluate it repeatedly."""
    return F.explode(F.array(value))


def _with_shingles(df: DataFrame) -> DataFrame:
    """Replace `text` with `shingles`, its shingle hashes in order. Rows with no shingles are dropped."""
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    tokenized = (
        df.withColumn("words", _prevent_inlining(words))
        .drop("text")
        .filter(F.size("words") >= SHINGLE_WORDS)
    )
    shingles = F.transform(
        F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS),
        lambda start: F.xxhash64(
            *(F.get("words", start + offset) for offset in range(SHINGLE_WORDS))
        ),
    )
    return tokenized.withColumn("shingles", _prevent_inlining(shingles)).drop("words")


def _build_candidate_windows(
    df: DataFrame,
    window_configs: Sequence[WindowConfig],
    shingles_by_stride: dict[int, set[int]],
) -> DataFrame:
    """Return `key`, `stride` and `window` for each window with enough of the template shingles for its stride.

    This is only a prefilter: computing signatures for every window would give the same result at many times the cost.
    """

    def to_sql_list(shingles: set[int]) -> str:
        return ", ".join(f"{shingle}L" for shingle in sorted(shingles)) or "NULL"

    all_shingles = set().union(*shingles_by_stride.values())
    hits_expr = f"transform(shingles, (shingle, place) -> if(shingle IN ({to_sql_list(all_shingles)}), place, NULL))"
    stride_hit_exprs = [
        f"filter(hits, place -> shingles[place] IN ({to_sql_list(shingles_by_stride[cfg.stride])}))"
        for cfg in window_configs
    ]
    with_hits = df.withColumn(
        "hits", _prevent_inlining(F.array_compact(F.expr(hits_expr)))
    ).filter(F.size("hits") > 0)
    with_hits = with_hits.withColumn(
        "hits", _prevent_inlining(F.array(*map(F.expr, stride_hit_exprs)))
    )

    def build_windows(config_index: int, config: WindowConfig) -> Column:
        hit_positions = F.col("hits")[config_index]

        def find_window_indices(first_hit: Column, hit_index: Column) -> Column:
            """Return the indices of the windows that contain `config.needed` hits starting from this one."""
            last_hit = F.get(hit_positions, hit_index + (config.needed - 1))
            low = F.greatest(F.floor(last_hit / config.stride) - 2, F.lit(0))
            high = F.floor(first_hit / config.stride)
            return F.when(
                last_hit.isNotNull() & (low <= high), F.sequence(low, high)
            ).otherwise(F.array())

        def slice_window(window_index: Column) -> Column:
            shingles = F.slice(
                "shingles",
                (window_index * config.stride + 1).cast("int"),
                3 * config.stride,
            )
            return F.struct(
                F.lit(config.stride).alias("stride"), shingles.alias("window")
            )

        return F.transform(
            F.array_distinct(
                F.flatten(F.transform(hit_positions, find_window_indices))
            ),
            slice_window,
        )

    return with_hits.select(
        "key", F.inline(F.concat(*starmap(build_windows, enumerate(window_configs))))
    )


def _lsh_band_hashes(shingles: Column, num_bands: Column, rows_per_band: int) -> Column:
    def min_hash(band: Column, row: int) -> Column:
        return F.array_min(
            F.transform(shingles, lambda shingle: F.xxhash64(band, F.lit(row), shingle))
        )

    return F.transform(
        F.sequence(F.lit(1), num_bands),
        lambda band: F.xxhash64(
            band, *(min_hash(band, row) for row in range(rows_per_band))
        ),
    )
