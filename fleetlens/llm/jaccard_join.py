"""Exact Jaccard similarity self-join on word shingles, computed as a sparse matrix product.

Let A be the document-by-shingle matrix. A times its transpose gives the intersection size of every
pair. A row with n shingles can only match if an intersection is at least threshold * n, and every
step uses this bound for pruning:

1. Count one block of columns first, and drop rows with too many shingles that no other row has.
2. Deduplicate rows, drop columns that occur in only one row, and merge identical columns into one
   weighted column. Drop rows with too little remaining weight.
3. Partition rows into bounded blocks, keeping similar rows together. Each tile (a pair of blocks)
   receives only the rows that share a rare column and have enough suffix weight for their sizes.
4. Accumulate each tile's intersection sizes panel by panel, and keep pairs that meet the threshold.

As a result, a passage shared by many documents costs no more than any other. Joins shard hot keys
(shingles, sets and families) to handle skew. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from fleetlens.functions.graphs import connected_component_labels
from fleetlens.llm.hashing import ngram_hashes, word_hashes
from fleetlens.llm.rows import (
    vectorize_row_function,
    deduplicate_by_id,
    utf8_bytes,
    with_computed_columns,
    wrap_in_row_struct,
)
from fleetlens.scale.components import connected_components
from fleetlens.scale.copies import repeat_rows
from fleetlens.scale.hot_keys import hot_keys_from_sizes, stage_counts
from fleetlens.scale.joins import sharded_join, union_by_name
from fleetlens.scale.limits import repartition_across_cores
from fleetlens.scale.scratch import stage, stage_with_cleanup
from fleetlens.scale.side_table import SideTable

_BLOCK_ROWS = _PANEL_COLUMNS = 1024
_ENTRIES_PER_ROW = 512
_N_PIVOTS = 16
_ROW_COLUMNS = ("node", "size", "columns", "weights")


@dataclass(frozen=True)
class SimilarityRule:
    """Two documents match if the Jaccard similarity of their shingles is at least `threshold`."""

    threshold: Fraction = Fraction(4, 5)
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a text, lowercasing ASCII letters only.

        A text shorter than `shingle_words` yields one shingle. A text with no words yields none.
        """
        words = word_hashes(text.lower().split())
        hashes = np.sort(
            ngram_hashes(words, max(min(self.shingle_words, len(words)), 1))
        )
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def is_reached[T: (Column, np.ndarray, int)](self, part: T, whole: T) -> T:
        """Return whether part / whole is at least the threshold, using exact arithmetic."""
        return part * self.threshold.denominator >= whole * self.threshold.numerator

    def greatest_partner(self, size: str, overlap: str) -> Column:
        """Return the maximum size of a set that can match a set of `size`, given `overlap`."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return expr(f"{overlap} * {numerator + denominator} div {numerator} - {size}")


def jaccard_components(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, the minimum id in its component.

    Texts that are null or have no words never match, and long texts are not truncated. The
    threshold is inclusive. Duplicate ids are resolved by keeping the maximum `text`. Rows with a
    null id get a null component. Other columns are ignored, and empty input gives empty output.
    `block_rows` affects performance only.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    return stage_with_cleanup(
        docs.sparkSession, lambda: _find_components(docs, rule, block_rows)
    )


def remove_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return, unchanged, the rows with the minimum id in their `jaccard_components` or a null id."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    components = stage_with_cleanup(
        docs.sparkSession, lambda: _find_components(docs, rule, _BLOCK_ROWS)
    )
    duplicate_ids = SideTable.measure(
        components.filter("doc_id != component_id").select("doc_id")
    )
    return (
        wrap_in_row_struct(docs, "doc_id")
        .join(duplicate_ids.hinted(), "doc_id", "left_anti")
        .select("row.*")
    )


def jaccard_pairs(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    block_rows: int = _BLOCK_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Find the edges of `jaccard_components`, whose count is quadratic in the near-duplicates.

    Returns the matching pairs (a, b, n_shared, n_union) of distinct shingle sets, with a < b, and
    a mapping from each `doc_id` to the `representative` id used for its set in those pairs.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    sets, matrix = _build_sets_and_matrix(docs, rule)
    rows = _compact_rows(matrix, rule).withColumn("is_settled", lit(False))
    pairs = _group_by_tile(rows, rule, block_rows).applyInArrow(
        lambda tile: _tile_pairs(tile, rule),
        "a long, b long, n_shared long, n_union long",
    )
    members = _assign_document_nodes(sets, matrix, matrix.select("digest", "node"))
    return pairs, members.selectExpr("doc_id", "node AS representative")


def _find_components(
    docs: DataFrame, rule: SimilarityRule, block_rows: int
) -> DataFrame:
    sets, matrix = _build_sets_and_matrix(docs, rule)
    rows = _settle_by_pivots(_compact_rows(matrix, rule), rule, block_rows)
    set_roots = matrix.join(
        _find_roots(rows, _group_by_tile(rows, rule, block_rows), rule), "node", "left"
    )
    members = _assign_document_nodes(
        sets, matrix, set_roots.selectExpr("digest", "coalesce(root, node) AS node")
    )
    return members.withColumnRenamed("node", "component_id")


def _find_roots(rows: DataFrame, tiles: GroupedData, rule: SimilarityRule) -> DataFrame:
    """Return the `root` of each `node` that matches in a tile or is connected to its anchor."""
    match_edges = tiles.applyInArrow(
        lambda tile: _tile_edges(tile, rule), "a long, b long"
    )
    anchor_edges = rows.filter("is_settled AND node != anchor").select("node", "anchor")
    return connected_components(match_edges.union(anchor_edges))


def _assign_document_nodes(
    sets: DataFrame, matrix: DataFrame, digest_nodes: DataFrame
) -> DataFrame:
    """Map each document to the `node` for its digest, or to its own id if it cannot match."""
    hot_digests = hot_keys_from_sizes(
        SideTable(matrix, is_small=False), ["digest"], "n_copies"
    )
    joined = sharded_join(sets, digest_nodes, ["digest"], hot_digests, "doc_id")
    members = joined.select("doc_id", "n_shingles", "node")
    return members.union(
        sets.filter("digest IS NULL").select("doc_id", "n_shingles", "doc_id")
    )


def _build_sets_and_matrix(
    docs: DataFrame, rule: SimilarityRule
) -> tuple[DataFrame, DataFrame]:
    """Return the `_build_shingle_sets` rows without shingles, and the distinct candidate sets.

    Each distinct set uses its minimum `doc_id` as `node`. Only these rows store shingles on disk.
    """

    def build_combined() -> DataFrame:
        sets = _build_shingle_sets(docs, rule)
        distinct_sets = (
            sets.filter("digest IS NOT NULL")
            .groupBy("digest", col("n_shingles").alias("size"))
            .agg(
                F.min("doc_id").alias("node"),
                count("*").alias("n_copies"),
                any_value("shingles").alias("shingles"),
            )
        )
        return union_by_name(sets.drop("shingles"), distinct_sets)

    combined = stage_with_cleanup(docs.sparkSession, build_combined)
    return combined.filter("node IS NULL").drop("node"), combined.filter(
        "node IS NOT NULL"
    )


def _build_shingle_sets(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Compute `n_shingles` per document, plus `shingles` and `digest` for match candidates."""

    def compute_shingle_set(text: bytes, has_id: bool) -> tuple:
        shingles = rule.shingles(text)
        if has_id and len(shingles):
            return len(shingles), xxh3_128_digest(shingles), shingles.view(np.int64)
        return len(shingles), None, None

    docs = docs.select(col("doc_id").cast("long"), "text")
    has_id = col("doc_id").isNotNull()
    isolated_docs = _find_isolated_docs(docs.filter(has_id), rule)
    candidate_ids = SideTable.measure(
        docs.select("doc_id").join(isolated_docs, "doc_id", "left_anti")
    )
    shingled_docs = with_computed_columns(
        docs.join(candidate_ids.hinted(), "doc_id", "left_semi").union(
            docs.filter(~has_id)
        ),
        [utf8_bytes("text"), has_id],
        vectorize_row_function(compute_shingle_set),
        "n_shingles long, digest binary, shingles array<long>",
    )
    return union_by_name(stage(shingled_docs.drop("text")), isolated_docs)


def _find_isolated_docs(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return (doc_id, n_shingles) for documents that one block of columns proves cannot match.

    Within that hash range alone, they have more unshared shingles than a matching document can
    have in total. The range is wide enough to prune mostly original text. All other documents go
    on to the full matrix product.
    """
    max_hash = int(min((1 - rule.threshold) * Fraction(5, 3), 1) * (2**64 - 1))

    def extract_block_shingles(text: bytes) -> tuple:
        shingles = rule.shingles(text)
        return len(shingles), shingles[shingles <= max_hash].view(np.int64)

    schema = "n_shingles long, shingles array<long>"
    size = col("n_shingles")
    return stage(
        with_computed_columns(
            docs,
            [utf8_bytes("text")],
            vectorize_row_function(extract_block_shingles),
            schema,
        )
        .select("doc_id", size, explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            *map(
                expr,
                ["min(doc_id) doc_id", "min(n_shingles) n_shingles", "count(*) n_rows"],
            )
        )
        .filter("n_rows = 1")
        .groupBy("doc_id", size)
        .count()
        .filter(~rule.is_reached(size - col("count"), size))
        .drop("count")
    )


def _compact_rows(matrix: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the candidate rows as merged `columns` and their `weights`.

    Applies prefix filtering: with columns ordered rarest first, the first column a matching pair
    shares must have enough suffix weight in both rows, so it is in both prefixes (`leading`).
    A column's `leader` is its minimum node, and a row's `anchor` is the leader that accounts for
    the most weight in it. `is_settled` is true if that weight alone proves the two match.
    """
    entries = matrix.select("node", "size", explode("shingles").alias("shingle"))
    shingle_stats = entries.groupBy("shingle").agg(
        count("*").alias("n_rows"),
        bit_xor(xxhash64("node")).alias("column"),
        F.min("node").alias("leader"),
        min_by("size", "node").alias("leader_size"),
    )
    shared_shingles, hot_shingles = stage_counts(
        shingle_stats.filter("n_rows > 1"), ["shingle"], "n_rows"
    )
    suffix_window = Window.partitionBy("node").orderBy(desc("n_rows"), "column")
    merged = (
        sharded_join(entries, shared_shingles, ["shingle"], hot_shingles, "node")
        .groupBy("node", "size", "column", "n_rows", "leader", "leader_size")
        .agg(count("*").alias("weight"))
        .withColumn("behind", F.sum("weight").over(suffix_window))
        .withColumn("led", F.sum("weight").over(Window.partitionBy("node", "leader")))
    )
    size = col("size")
    anchor_weight = col("best.led")
    in_prefix = rule.is_reached(col("behind"), size)
    rows = merged.groupBy("node", "size").agg(
        collect_list(struct("column", "weight")).alias("entries"),
        collect_list(when(in_prefix, struct("column", "behind"))).alias("leading"),
        F.max(struct("led", -col("leader"), "leader", "leader_size")).alias("best"),
    )
    return stage(
        rows.filter("size(leading) > 0").select(
            "node",
            "size",
            col("entries.column").alias("columns"),
            col("entries.weight").alias("weights"),
            "leading",
            col("best.leader").alias("anchor"),
            rule.is_reached(
                anchor_weight, size + col("best.leader_size") - anchor_weight
            ).alias("is_settled"),
        )
    )


def _settle_by_pivots(
    rows: DataFrame, rule: SimilarityRule, block_rows: int
) -> DataFrame:
    """Use sampled pivots to settle more rows for anchors with over `block_rows` unsettled rows.

    Near-duplicates can match each other but not their anchor, e.g. when the anchor only quotes
    them. All rows of such an anchor are therefore first compared with a few pivots, sampled from
    both its settled and unsettled rows. The root of each resulting component is the new anchor.
    """
    pivot_exprs = (
        min_by(
            "node",
            when(col("is_settled") == bool(seed % 2), xxhash64("node", lit(seed))),
        )
        for seed in range(_N_PIVOTS)
    )
    anchors = rows.groupBy("anchor").agg(
        *_block_count_aggregates(block_rows),
        count_if(~col("is_settled")).alias("n_open"),
        array_distinct(array(*pivot_exprs)).alias("pivots"),
    )
    oversized_groups, hot_anchors = stage_counts(
        anchors.filter(col("n_open") > block_rows), ["anchor"], "n_rows"
    )
    if oversized_groups.isEmpty():
        return rows
    members = sharded_join(
        rows,
        oversized_groups.select("anchor", "n_blocks"),
        ["anchor"],
        hot_anchors,
        "node",
    )
    pivot_nodes = oversized_groups.select(
        "anchor", "n_blocks", explode("pivots").alias("node")
    )
    pivots = repeat_rows(
        pivot_nodes.join(rows.select(*_ROW_COLUMNS), "node"), "n_blocks", block_rows
    )
    tile_rows = (
        members.selectExpr(
            "anchor",
            "pmod(xxhash64(node), n_blocks) part",
            "true is_low",
            *_ROW_COLUMNS,
        )
        .union(pivots.selectExpr("anchor", "copy", "false", *_ROW_COLUMNS))
        .withColumn("is_high", ~col("is_low"))
    )
    tiles = repartition_across_cores(tile_rows, "anchor", "part").groupBy(
        "anchor", "part"
    )
    roots = _find_roots(rows, tiles, rule)
    is_settled = expr("is_settled OR root IS NOT NULL")
    updated_columns = {"anchor": coalesce("root", "anchor"), "is_settled": is_settled}
    return stage(
        rows.join(roots, "node", "left").withColumns(updated_columns).drop("root")
    )


def _block_count_aggregates(block_rows: int) -> tuple[Column, Column]:
    """Return aggregates for a group's `n_rows` and `n_blocks`. Long rows take more block space."""
    weighted_count = F.sum(greatest(lit(1), F.size("columns") / _ENTRIES_PER_ROW))
    return count("*").alias("n_rows"), ceil(weighted_count / block_rows).alias(
        "n_blocks"
    )


def _group_by_tile(
    rows: DataFrame, rule: SimilarityRule, block_rows: int
) -> GroupedData:
    """Group rows by tile, with `is_low` and `is_high` marking which of its two blocks they are in.

    Rows with the same anchor form two families, settled and unsettled, and each family is split
    into blocks. Settled rows are already connected through their anchor and need no pairwise
    comparison, so a large cluster of near-duplicates takes linear time.
    """
    rows = rows.withColumn("family", struct("anchor", "is_settled"))
    families = rows.groupBy("family").agg(*_block_count_aggregates(block_rows))
    block_counts, hot_families = stage_counts(families, ["family"], "n_rows")

    probes = rows.select("node", "size", "family", inline("leading"))
    probes = probes.withColumn("reach", rule.greatest_partner("size", "behind"))
    prefix_stats = (
        probes.groupBy("column", col("family").alias("other"))
        .agg(
            F.min("size").alias("least"),
            F.max("reach").alias("most"),
            count("*").alias("n"),
        )
        .join(
            block_counts.selectExpr("family AS other", "n_blocks AS n_others"), "other"
        )
    )
    prefix_index, hot_columns = stage_counts(prefix_stats, ["column"], "n")
    candidates = (
        sharded_join(probes, prefix_index, ["column"], hot_columns, "node")
        .filter("family != other OR NOT family.is_settled")
        .filter("least <= reach AND size <= most")
        .select("node", "other", "n_others")
        .distinct()
    )
    tile_rows = (
        candidates.join(
            sharded_join(rows, block_counts, ["family"], hot_families, "node"), "node"
        )
        .withColumn("part", expr("explode(sequence(0L, n_others - 1))"))
        .withColumn(
            "own", expr("struct(family, pmod(xxhash64(node), n_blocks) AS part)")
        )
        .withColumn("met", expr("struct(other AS family, part)"))
        .selectExpr(
            "least(own, met) AS low",
            "greatest(own, met) AS high",
            "own >= met AS is_high",
            "own <= met AS is_low",
            *_ROW_COLUMNS,
        )
    )
    return repartition_across_cores(tile_rows, "low", "high").groupBy("low", "high")


def _tile_pairs(tile: pa.Table, rule: SimilarityRule) -> pa.Table:
    low = tile.filter(tile["is_low"])
    high = tile.filter(tile["is_high"])
    overlaps = _intersection_sizes(low, high)
    i, j = np.nonzero(overlaps)
    a = low["node"].to_numpy()[i]
    b = high["node"].to_numpy()[j]
    n_shared = overlaps[i, j].astype(np.int64)
    n_union = low["size"].to_numpy()[i] + high["size"].to_numpy()[j] - n_shared
    is_diagonal_tile = len(low) + len(high) > len(tile)
    pairs = {"a": np.minimum(a, b), "b": np.maximum(a, b)}
    return pa.table({**pairs, "n_shared": n_shared, "n_union": n_union}).filter(
        rule.is_reached(n_shared, n_union) & ((a < b) | (not is_diagonal_tile))
    )


def _tile_edges(tile: pa.Table, rule: SimilarityRule) -> pa.Table:
    """Reduce the tile's matching pairs to at most one edge per row, preserving connectivity."""
    nodes = np.sort(tile["node"].to_numpy())
    pairs = _tile_pairs(tile, rule)
    a, b = (np.searchsorted(nodes, pairs[endpoint].to_numpy()) for endpoint in "ab")
    roots = nodes[connected_component_labels(len(nodes), a, b)]
    return pa.table({"a": nodes, "b": roots}).filter(nodes != roots)


def _intersection_sizes(low: pa.Table, high: pa.Table) -> np.ndarray:
    """Multiply two sparse blocks using dense panels of their shared columns."""
    overlaps = np.zeros((len(low), len(high)))
    common = np.intersect1d(
        *(pc.list_flatten(block["columns"]).to_numpy() for block in (low, high))
    )
    for (left_rows, left), (right_rows, right) in zip(
        _iter_panels(low, common), _iter_panels(high, common)
    ):
        overlaps[np.ix_(left_rows, right_rows)] += left @ np.sign(right).T
    return overlaps


def _iter_panels(
    block: pa.Table, common: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and dense weights of nonzero rows for each slice of `common` columns."""
    columns, weights = (
        pc.list_flatten(block[name]).to_numpy() for name in ("columns", "weights")
    )
    row_indices = pc.list_parent_indices(block["columns"].combine_chunks()).to_numpy()
    entries = np.flatnonzero(np.isin(columns, common))
    entries = entries[np.argsort(columns[entries])]
    column_indices = np.searchsorted(common, columns[entries])
    for start in range(0, len(common), _PANEL_COLUMNS):
        entry_slice = slice(
            *np.searchsorted(column_indices, [start, start + _PANEL_COLUMNS])
        )
        rows, panel_rows = np.unique(
            row_indices[entries[entry_slice]], return_inverse=True
        )
        panel = np.zeros((len(rows), min(_PANEL_COLUMNS, len(common) - start)))
        panel[panel_rows, column_indices[entry_slice] - start] = weights[
            entries[entry_slice]
        ]
        yield rows, panel
