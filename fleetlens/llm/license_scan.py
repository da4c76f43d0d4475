"""Detect license mentions and notices in documents using only built-in Spark functions.

Each text is scanned once to index the positions of words that occur in any phrase or template.
Phrases are matched against that index, and templates by an exact set-similarity join (based on
PPJoin: Xiao, Wang, Lin and Yu, WWW 2008). Word sets are sorted by ascending corpus frequency for
prefix filtering: a matching block must contain one of the template's rarest words, so common words
generate no candidates.

Blocks ignore line breaks, since notices can be wrapped and embedded arbitrarily. A template's
`stride` is its word count rounded up to a power of two. It is compared with blocks that are two
strides long and start at every multiple of the stride, so any span of the template's length is
fully contained in at least one block.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    md5,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    to_json,
    translate,
    unhex,
)

from fleetlens.llm.license_notices import NOTICES, PHRASES, NoticeTemplate
from fleetlens.llm.rows import deduplicate_by_id
from fleetlens.scale.joins import lookup_join, union_by_name
from fleetlens.scale.scratch import stage
from fleetlens.scale.side_table import SideTable

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Tokens are never empty, so the empty string is a safe end-of-text sentinel.
_END_MARKER = ""
_BLOCK_KEYS = ["doc_id", "stride", "block"]


def build_notice_table(
    spark: SparkSession, notices: Iterable[NoticeTemplate] = NOTICES
) -> DataFrame:
    """Build the template table (label, telling, text). A custom table of any size can replace it."""
    return _literal_table(spark, notices, NoticeTemplate._fields)


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    phrases: Mapping[str, str] = PHRASES,
    min_percent: int = 80,
) -> DataFrame:
    """Return one row per document (doc_id, text) with its `n_words` and detected licenses.

    `n_base` counts exact phrase matches, `first_word` and `last_word` are their minimum and maximum
    zero-based start positions, and `base_labels` lists their labels. `labels` also includes those
    from `find_templates`, and `score` is the highest template containment, or 0. A template match
    is discarded if its block lacks the distinguishing phrase (`telling`), or if another template
    fits the same words better. Labels are deduplicated, sorted and comma-separated.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Null
    text has no words, and long texts are never truncated. Rows with a null ID are dropped, and
    duplicate IDs keep the text that sorts last. Other columns are ignored, and empty input
    produces empty output.
    """
    spark = docs.sparkSession
    template_sets = _build_template_sets(
        build_notice_table(spark) if templates is None else templates, min_percent
    )
    phrase_labels = _literal_table(spark, phrases.items(), ("text", "label"))
    search_phrases = phrase_labels.select(_tokenize("text").alias("phrase"), "label")
    search_phrases = union_by_name(
        search_phrases, template_sets.rows.selectExpr("telling AS phrase")
    ).distinct()
    phrase_words = search_phrases.select(
        "*", posexplode("phrase").alias("offset", "word")
    )
    positions = _places(
        docs, _explode_words(template_sets).union(phrase_words.select("word"))
    )

    mentions = stage(
        lookup_join(positions, SideTable.measure(phrase_words), ["word"], "doc_id")
        .groupBy("doc_id", "label", "phrase", expr("bigint(place - offset) AS start"))
        .count()
        .filter("count = size(phrase)")
    )
    findings = union_by_name(
        positions.filter(col("word") == _END_MARKER).selectExpr(
            "doc_id", "bigint(place) AS n_words"
        ),
        mentions.selectExpr("doc_id", "start", "label", "label AS base_label").dropna(),
        _select_best_matches(
            _match_blocks_to_templates(positions, template_sets),
            mentions.filter("label IS NULL"),
            template_sets,
        ),
    )
    return findings.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        count("start").alias("n_base"),
        F.min("start").alias("first_word"),
        F.max("start").alias("last_word"),
        array_join(sort_array(collect_set("base_label")), ",").alias("base_labels"),
        array_join(sort_array(collect_set("label")), ",").alias("labels"),
        coalesce(F.max("containment"), lit(0.0)).alias("score"),
    )


def find_templates(
    docs: DataFrame, templates: DataFrame, min_percent: int = 80
) -> DataFrame:
    """Find all document blocks containing at least `min_percent` of a template's distinct words.

    Returns the `doc_id`, the block's word range [`start`, `end`), the template's `label` and
    `text`, the `containment` from 0 to 1, and the `missing` words. Templates are deduplicated, and
    those without words never match. Documents are handled as in `scan_licenses`.
    """
    template_sets = _build_template_sets(templates, min_percent)
    return _match_blocks_to_templates(
        _places(docs, _explode_words(template_sets)), template_sets
    ).selectExpr(
        "doc_id",
        "block * stride AS start",
        "(block + 2) * stride AS end",
        "label",
        "text",
        "containment",
        "array_except(words, shared) AS missing",
    )


def _literal_table(
    spark: SparkSession, rows: Iterable, column_names: Sequence[str]
) -> DataFrame:
    structs = array(*(struct(*map(lit, row)) for row in rows))
    fields = ", ".join(f"{name}: string" for name in column_names)
    return spark.range(0, 1, 1, 1).select(
        inline(structs.cast(f"array<struct<{fields}>>"))
    )


def _tokenize(text_col: str) -> Column:
    lowercased = translate(
        coalesce(text_col, lit("")), ascii_uppercase, ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _build_template_sets(templates: DataFrame, min_percent: int) -> SideTable:
    """Return each `template` with its distinct `words`, minimum overlap (`needed`) and stride."""
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    tokenized = (
        templates.select(*NoticeTemplate._fields)
        .distinct()
        .withColumn("all_words", _tokenize("text"))
    )
    return SideTable.measure(
        tokenized.filter("size(all_words) > 0").select(
            unhex(md5(to_json(struct(*NoticeTemplate._fields)))).alias("template"),
            "label",
            "text",
            _tokenize("telling").alias("telling"),
            array_distinct("all_words").alias("words"),
            expr(
                f"int(ceil(size(array_distinct(all_words)) * {min_percent} / 100)) AS needed"
            ),
            expr("shiftleft(1L, length(bin(size(all_words) - 1))) AS stride"),
        )
    )


def _explode_words(template_sets: SideTable, *extra_cols: str) -> DataFrame:
    return template_sets.rows.select(*extra_cols, explode("words").alias("word"))


def _places(docs: DataFrame, search_words: DataFrame) -> DataFrame:
    """Stage the position (`place`) of every search `word` and end marker in each document."""
    docs = deduplicate_by_id(
        docs.select("doc_id", "text").dropna(subset="doc_id"), "doc_id", "text"
    )
    end_marker = _literal_table(docs.sparkSession, [[_END_MARKER]], ["word"])
    vocabulary = SideTable.measure(search_words.union(end_marker).distinct())
    words = posexplode_outer(array_append(_tokenize("text"), _END_MARKER)).alias(
        "place", "word"
    )
    return stage(
        lookup_join(
            docs.select("doc_id", words), vocabulary, ["word"], "doc_id", "left_semi"
        )
    )


def _rarest_first() -> Column:
    """Aggregate distinct words in a global order: ascending frequency, with ties broken by word."""
    return sort_array(collect_set(struct("frequency", "word")))["word"].alias("ordered")


def _match_blocks_to_templates(
    positions: DataFrame, template_sets: SideTable
) -> DataFrame:
    """Return the block-template pairs that meet the minimum overlap, with their `shared` words."""
    frequencies = positions.groupBy("word").agg(count("*").alias("frequency"))
    template_words = _explode_words(template_sets, "template", "stride", "needed").join(
        frequencies, "word", "left"
    )
    template_words = SideTable.measure(template_words.fillna({"frequency": 0}))
    # `n_left` counts the words from this position onward, an upper bound on the remaining overlap.
    prefixes = SideTable.measure(
        template_words.rows.groupBy("template", "stride", "needed")
        .agg(_rarest_first())
        .selectExpr(
            "*",
            "posexplode(slice(ordered, 1, size(ordered) - needed + 1)) AS (n, word)",
        )
        .selectExpr(
            "stride", "word", "template", "needed", "size(ordered) - n AS n_left"
        )
    )
    blocks = _build_candidate_blocks(positions, template_words, prefixes).withColumn(
        "n_words", size("ordered")
    )
    min_overlap = F.min("needed").alias("fewest")
    min_overlap_by_stride = prefixes.narrow(
        lambda df: df.groupBy("stride").agg(min_overlap)
    )
    probes = (
        lookup_join(blocks, min_overlap_by_stride, ["stride"], "doc_id")
        .filter("n_words >= fewest")
        .selectExpr(
            "*", "posexplode(slice(ordered, 1, n_words - fewest + 1)) AS (n, word)"
        )
    )
    length_filter = "n_words >= needed"
    positional_filter = "least(n_words - n, n_left) >= needed"
    candidates = (
        lookup_join(probes, prefixes, ["stride", "word"], "doc_id")
        .filter(f"{length_filter} AND {positional_filter}")
        .select("doc_id", "block", "template", "ordered")
        .distinct()
    )
    return (
        lookup_join(candidates, template_sets, ["template"], "doc_id")
        .withColumn("shared", array_intersect("words", "ordered"))
        .filter("size(shared) >= needed")
        .withColumn("containment", size("shared") / size("words"))
    )


def _explode_covering_blocks(position_col: str) -> Column:
    """Explode a position into the two blocks that cover it, or just one within the first stride."""
    return expr(
        f"explode(sequence(greatest({position_col} div stride - 1, 0), {position_col} div stride))"
    )


def _build_candidate_blocks(
    positions: DataFrame, template_words: SideTable, prefixes: SideTable
) -> DataFrame:
    """Stage the `ordered` template words of each block that contains a template prefix word."""

    def assign_blocks(
        word_positions: DataFrame, words: SideTable, *extra_cols: str
    ) -> DataFrame:
        strides = words.narrow(
            lambda df: df.select("word", "stride", *extra_cols).distinct()
        )
        return lookup_join(word_positions, strides, ["word"], "doc_id").withColumn(
            "block", _explode_covering_blocks("place")
        )

    candidate_keys = SideTable.measure(
        assign_blocks(positions, prefixes).select(_BLOCK_KEYS).distinct()
    )
    candidate_positions = positions.join(
        candidate_keys.select("doc_id").hinted(), "doc_id", "left_semi"
    )
    block_words = assign_blocks(candidate_positions, template_words, "frequency").join(
        candidate_keys.hinted(), _BLOCK_KEYS, "left_semi"
    )
    return stage(block_words.groupBy(_BLOCK_KEYS).agg(_rarest_first()))


def _select_best_matches(
    matches: DataFrame, mentions: DataFrame, template_sets: SideTable
) -> DataFrame:
    """Drop matches that lack their distinguishing phrase or are dominated by a better match.

    This disambiguates related licenses, whose notices differ by only a word or two.
    """
    strides = template_sets.narrow(
        lambda df: df.selectExpr("telling AS phrase", "stride").distinct()
    )
    blocks_with_phrase = (
        lookup_join(mentions, strides, ["phrase"], "doc_id")
        .withColumn("block", _explode_covering_blocks("start"))
        .filter("start + size(phrase) <= (block + 2) * stride")
        .selectExpr(*_BLOCK_KEYS, "phrase AS telling", "true AS is_told")
        .distinct()
    )
    match = struct(
        "label", "shared", struct("containment", size("shared")).alias("fit")
    )
    dominates = (
        "rival.fit > own.fit AND size(array_except(own.shared, rival.shared)) = 0"
    )
    non_dominated = f"filter(matches, own -> NOT exists(matches, rival -> {dominates}))"
    return (
        matches.join(blocks_with_phrase, [*_BLOCK_KEYS, "telling"], "left")
        .filter("size(telling) = 0 OR is_told")
        .groupBy(_BLOCK_KEYS)
        .agg(collect_list(match).alias("matches"))
        .selectExpr("doc_id", f"inline({non_dominated})")
        .select("doc_id", "label", "fit.containment")
    )
