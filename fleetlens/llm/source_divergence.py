"""Measure term-usage divergence between each language's sources and find their distinctive terms.

Each language is a source-by-term count matrix, sorted by descending source size and term frequency
so that zeros cluster in large quadrants. Spark partitions the matrix into tiles and encodes each
non-empty tile as a k²-tree. When a term is absent from both sources, its divergence depends only on
the source sizes. That baseline is applied to every term first. A joint traversal of two trees then
visits only the non-empty leaves and adds their difference from the baseline (the excess).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.llm.quadtree import LEAF_SIDE, QuadTree, find_leaf_pairs
from fleetlens.llm.rows import map_batches, utf8_bytes
from fleetlens.llm.terms import WORDS_FOLDING, count_terms
from fleetlens.scale.hot_keys import find_hot_keys
from fleetlens.scale.joins import lookup_join, union_by_name
from fleetlens.scale.limits import repartition_across_cores
from fleetlens.scale.ordering import with_positions
from fleetlens.scale.scratch import stage, stage_with_cleanup
from fleetlens.scale.side_table import SideTable

_SOURCE_KEYS = ["lang", "source"]
_TERM_KEYS = ["lang", "term"]
_TILE_SCHEMA = (
    "lang string, n_rows long, band long, strip long, "
    "tree struct<levels: array<binary>, leaves: binary>"
)
_LEAVES_PER_BATCH = 1024


@dataclass(frozen=True)
class AuditRule:
    """Settings for the source divergence audit.

    A language's vocabulary is the terms that occur in at least `min_docs` of its documents. `prior`
    is the pseudocount added to each of these terms in every source. Up to `top_terms` terms are
    reported per source. Tiles have side length 8 * 2**`tile_depth`, which does not affect results.
    """

    min_docs: int = 10
    prior: int = 2
    top_terms: int = 10
    tile_depth: int = 6

    def __post_init__(self) -> None:
        if self.prior < 1 or self.tile_depth < 1:
            raise ValueError("prior and tile_depth must be at least 1")

    def share(self, count: str, total: str) -> Column:
        """Return 1 + a term's share in parts per billion, smoothed over `n_terms` terms."""
        scaled = f"1000000000 * CAST({count} + {self.prior} AS decimal(20))"
        return expr(
            f"if(n_terms = 0, 1, 1 + {scaled} div ({total} + {self.prior} * n_terms))"
        )


def source_divergence(docs: DataFrame, rule: AuditRule = AuditRule()) -> DataFrame:
    """Compare the term usage of each source in `docs` (text, lang, source) within its language.

    The divergence between two shares p and q of a term is (p - q)² / (p + q), rounded down. Where
    `part` is 'pair', `item` is another source in the language and `value` is the divergence summed
    over the vocabulary. Where `part` is 'term', the items are the source's most overrepresented
    terms relative to the language. `rank` is 1-based, ordered by descending value with ties broken
    by item. All arithmetic is exact.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. Nulls are treated
    as empty strings in all three columns. Sources with no terms are still compared, texts are not
    truncated, and duplicate rows are counted each time. Other columns are ignored, and empty input
    produces empty output.
    """

    def build_report() -> DataFrame:
        cells, sources = _build_count_matrix(docs, rule)
        shares = lookup_join(cells, sources, _SOURCE_KEYS, "term").withColumn(
            "p", rule.share("count", "size")
        )
        return _rank_source_pairs(shares, sources, rule).union(
            _rank_overused_terms(shares, rule)
        )

    return stage_with_cleanup(docs.sparkSession, build_report)


def _divergence(p: str, q: str) -> Column:
    return expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _count_source_terms(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> list:
    """Count a batch's terms per source, adding a null-term placeholder row for each source."""
    lang_ids, source_ids = (
        names.dictionary_encode().indices.to_numpy() for names in (langs, sources)
    )
    group_keys = lang_ids.astype(np.int64) * len(texts) + source_ids
    _, first_rows, group_ids = np.unique(
        group_keys, return_index=True, return_inverse=True
    )
    counts = count_terms(texts, WORDS_FOLDING)
    cell_keys, cell_ids, n_docs = np.unique(
        counts.term * len(first_rows) + group_ids[counts.text],
        return_inverse=True,
        return_counts=True,
    )
    term_ids, group_ids = np.divmod(cell_keys, len(first_rows))
    row_indices = np.concatenate([first_rows[group_ids], first_rows])
    zeros = np.zeros_like(first_rows)
    return [
        langs.take(row_indices),
        sources.take(row_indices),
        pa.concat_arrays(
            [counts.vocabulary.take(term_ids), pa.nulls(len(first_rows), pa.binary())]
        ),
        np.concatenate([np.bincount(cell_ids, counts.count).astype(np.int64), zeros]),
        np.concatenate([n_docs, zeros]),
    ]


def _build_count_matrix(
    docs: DataFrame, rule: AuditRule
) -> tuple[DataFrame, SideTable]:
    """Return vocabulary term counts with a `column` index, and sources with a `row` index."""
    texts = docs.select(
        utf8_bytes("text"), *(coalesce(name, lit("")) for name in _SOURCE_KEYS)
    )
    schema = "lang string, source string, term binary, count long, n_docs long"
    sums = F.sum("count").alias("count"), F.sum("n_docs").alias("n_docs")
    counts = stage(
        map_batches(texts, _count_source_terms, schema)
        .groupBy(*_SOURCE_KEYS, "term")
        .agg(*sums)
    )

    totals = counts.where("term IS NOT NULL").groupBy(_TERM_KEYS).agg(*sums)
    vocabulary = totals.where(col("n_docs") >= rule.min_docs).selectExpr(
        *_TERM_KEYS, "count AS lang_count"
    )
    term_index = SideTable.measure(
        _number_by_size_desc(vocabulary, "lang_count", "term", "column").drop("n_rows")
    )
    cells = stage(lookup_join(counts.drop("n_docs"), term_index, _TERM_KEYS, "source"))

    all_sources = counts.where("term IS NULL").select(*_SOURCE_KEYS, "count")
    sizes = (
        union_by_name(cells, all_sources)
        .groupBy(_SOURCE_KEYS)
        .agg(F.sum("count").alias("size"))
    )
    lang_stats = term_index.rows.groupBy("lang").agg(
        F.count("*").alias("n_terms"), F.sum("lang_count").alias("lang_size")
    )
    source_index = _number_by_size_desc(sizes, "size", "source", "row")
    sources = lookup_join(
        source_index, SideTable.measure(lang_stats), ["lang"], "source", "left"
    ).fillna(0)
    return cells, SideTable.measure(
        sources.withColumn("unseen", rule.share("0", "size"))
    )


def _number_by_size_desc(
    df: DataFrame, size_column: str, tiebreaker: str, index_column: str
) -> DataFrame:
    """Add a 0-based index by descending size within each language, and its row count `n_rows`."""
    df = stage(df).withColumn("lack", -col(size_column))
    ranked = with_positions(
        df, ["lang"], ["lack", tiebreaker], find_hot_keys(df, ["lang"])
    )
    return ranked.withColumn(index_column, col("position") - 1).drop("lack", "position")


def _rank_items(df: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(_SOURCE_KEYS).orderBy(desc("value"), "item")
    )
    return df.select(
        *_SOURCE_KEYS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _rank_overused_terms(shares: DataFrame, rule: AuditRule) -> DataFrame:
    overused = shares.withColumn("q", rule.share("lang_count", "lang_size")).where(
        "p > q"
    )
    item_columns = {"item": col("term").cast("string"), "value": _divergence("p", "q")}
    return _rank_items(overused.withColumns(item_columns), "term").where(
        col("rank") <= rule.top_terms
    )


def _rank_source_pairs(
    shares: DataFrame, sources: SideTable, rule: AuditRule
) -> DataFrame:
    tile_size = LEAF_SIDE << rule.tile_depth
    members = sort_array(collect_list(struct("row", "source", "unseen"))).alias(
        "members"
    )
    band = expr(f"row div {tile_size} AS band")
    bands = SideTable.measure(sources.rows.groupBy("lang", band).agg(members))

    all_bands = expr(f"explode(sequence(0L, (n_rows - 1) div {tile_size}))")
    source_bands = repartition_across_cores(sources.rows, *_SOURCE_KEYS).withColumn(
        "band", all_bands
    )
    pairs = (
        lookup_join(source_bands, bands, ["lang", "band"], "source")
        .select(
            *_SOURCE_KEYS, "row", "unseen", "n_terms", explode("members").alias("other")
        )
        .withColumns({"other_row": col("other.row"), "item": col("other.source")})
        .where("row != other_row")
    )
    excess = _pairwise_excess_divergence(
        _build_quadtrees(shares, rule.tile_depth), bands, rule.tile_depth
    )
    baseline = col("n_terms") * _divergence("unseen", "other.unseen")
    joined = pairs.join(excess, ["lang", "row", "other_row"], "left")
    return _rank_items(
        joined.withColumn("value", baseline + expr("coalesce(excess, 0)")), "pair"
    )


def _build_quadtrees(shares: DataFrame, depth: int) -> DataFrame:
    """Build a quadtree of shares per non-empty tile (row block `band`, column block `strip`)."""
    tile_size = LEAF_SIDE << depth
    tile_keys = ["lang", "n_rows", "band", "strip"]
    schema = to_arrow_schema(StructType.fromDDL(_TILE_SCHEMA))

    def build_tile_tree(cells: pa.Table) -> pa.Table:
        rows, columns, values = (
            cells[name].to_numpy() for name in ("row", "column", "p")
        )
        tree = QuadTree.build(rows % tile_size, columns % tile_size, values, depth)
        key = {name: cells[name][0].as_py() for name in tile_keys}
        return pa.Table.from_pylist([{**key, "tree": asdict(tree)}], schema)

    tiled = shares.selectExpr(
        *tile_keys[:2],
        f"row div {tile_size} AS band",
        f"column div {tile_size} AS strip",
        "row",
        "column",
        "p",
    )
    return (
        repartition_across_cores(tiled, *tile_keys)
        .groupBy(tile_keys)
        .applyInArrow(build_tile_tree, _TILE_SCHEMA)
    )


def _pairwise_excess_divergence(
    trees: DataFrame, bands: SideTable, depth: int
) -> DataFrame:
    """Compute the divergence minus the zero-count baseline for each (`row`, `other_row`) pair."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            first, second = (
                QuadTree(**pair[name]) if pair[name] else QuadTree.of_zeros(depth)
                for name in ("upper_tree", "lower_tree")
            )
            excess = _tile_excess_divergence(
                first, second, pair["upper_unseen"], pair["lower_unseen"]
            )
            a, b = excess.nonzero()
            columns = {
                "a": pair["upper"] * tile_size + a,
                "b": pair["lower"] * tile_size + b,
            }
            lang = pa.repeat(pair["lang"], len(a))
            yield pa.record_batch({"lang": lang, **columns, "excess": excess[a, b]})

    tile_size = LEAF_SIDE << depth
    pair_keys = ["lang", "strip", "upper", "lower"]
    replicated = trees.selectExpr(
        "*", f"explode(sequence(0L, (n_rows - 1) div {tile_size})) AS other"
    )
    replicated = replicated.selectExpr(
        "*", "least(band, other) AS upper", "greatest(band, other) AS lower"
    )
    tree_aggs = [
        expr(f"first(if(band = {n}, tree, NULL), true) AS {n}_tree")
        for n in pair_keys[2:]
    ]
    tile_pairs = (
        repartition_across_cores(replicated, *pair_keys)
        .groupBy(pair_keys)
        .agg(*tree_aggs)
    )
    for name in pair_keys[2:]:
        unseen = bands.select(
            "lang", f"band AS {name}", f"members.unseen AS {name}_unseen"
        )
        tile_pairs = lookup_join(
            tile_pairs if bands.is_small else stage(tile_pairs),
            unseen,
            ["lang", name],
            "strip",
        )
    return (
        tile_pairs.mapInArrow(compare_tiles, "lang string, a long, b long, excess long")
        .where("a < b")
        .groupBy("lang", "a", "b")
        .agg(F.sum("excess").alias("excess"))
        .selectExpr("lang", "stack(2, a, b, b, a) AS (row, other_row)", "excess")
    )


def _tile_excess_divergence(
    first: QuadTree, second: QuadTree, *unseen_shares: list[int]
) -> np.ndarray:
    """Compute the excess divergence between each row of `first` and each row of `second`.

    `unseen_shares` has one list per tile, giving each row's smoothed share for a zero count.
    """

    def sum_divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        p, q = p[:, :, None, :], q[:, None, :, :]
        return ((p - q) ** 2 // (p + q)).sum(axis=3)

    heights = len(unseen_shares[0]), len(unseen_shares[1])
    p_unseen, q_unseen = (
        np.array(shares + [1] * (-len(shares) % LEAF_SIDE)).reshape(-1, LEAF_SIDE, 1)
        for shares in unseen_shares
    )
    p_leaves = first.squares()
    q_leaves = second.squares()
    pairs = find_leaf_pairs(first, second, heights)
    excess = np.zeros((len(p_unseen), len(q_unseen), LEAF_SIDE, LEAF_SIDE), np.int64)
    for start in range(0, len(pairs.first), _LEAVES_PER_BATCH):
        a, b, a_row, b_row = (
            field[start : start + _LEAVES_PER_BATCH] for field in pairs
        )
        p, q, p_zero, q_zero = (
            p_leaves[a],
            q_leaves[b],
            p_unseen[a_row],
            q_unseen[b_row],
        )
        actual = sum_divergence(np.where(p, p, p_zero), np.where(q, q, q_zero))
        np.add.at(
            excess, (a_row, b_row), actual - LEAF_SIDE * sum_divergence(p_zero, q_zero)
        )
    return excess.swapaxes(1, 2).reshape(LEAF_SIDE * len(excess), -1)[
        : heights[0], : heights[1]
    ]
