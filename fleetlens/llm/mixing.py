"""Mix sources according to target weights, with a cap on the number of epochs per source.

Only per-source aggregates are shuffled, never the texts. Sources of any size are sampled by
applying a threshold to a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from fleetlens.llm.rows import wrap_in_row_struct
from fleetlens.scale.joins import lookup_join
from fleetlens.scale.ordering import global_running_sum
from fleetlens.scale.scratch import stage
from fleetlens.scale.side_table import SideTable

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DRAW_BITS, _DIGIT_BITS = 30, 10
_ADDED_COLUMNS = ("size", "source_size", "target", "copies", "taken")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources = docs.select("source").distinct().withColumn("one", lit(1))
    ranked = global_running_sum(sources, [col("source").asc_nulls_last()], "one")
    weights = array(*(lit(float(weight)) for weight in cycle))
    weight_index = ((col("running") - 1) % len(cycle)).cast("int")
    return ranked.select("source", weights[weight_index].alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    max_epochs: float = 3.0,
    total_words: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document (doc_id, text, source) to include in the mix.

    The `total_words` budget, which defaults to the corpus size, is split across sources by
    `weights`. Each source is capped at `max_epochs` times its size; the excess is redistributed,
    or dropped if all sources are capped. A source is repeated for as many full epochs as fit its
    target, and a seeded sample of its documents fills the remainder. The result differs from the
    target by at most half the size of the document at the sampling cutoff.

    Also adds `size` in words, `source_size`, the source's `target`, and the words `taken`. Null
    text has size 0, and a null source is treated as its own source. Sources with no words or no
    positive weight contribute nothing, and multiple weights for a source are summed. Duplicate
    rows are counted individually but sampled together. Added columns overwrite input columns of
    the same name, and empty input produces empty output.
    """
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    sample_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    )
    wrapped_docs = wrap_in_row_struct(
        docs,
        _source_key(),
        word_count.alias("size"),
        sample_hash.alias("draw"),
        replaced=_ADDED_COLUMNS,
    )
    doc_hashes = stage(wrapped_docs.drop("row"))

    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.sum("weight").alias("weight"))
    )
    source_sizes = doc_hashes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources = stage(
        source_sizes.join(source_weights, "source_key", "left").fillna({"weight": 0})
    )
    if total_words is None:
        total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = _water_fill(sources, total_words, max_epochs).withColumns(
        {
            "epochs": expr("bigint(target) div greatest(source_size, 1)"),
            "missing": expr("bigint(target) % greatest(source_size, 1)"),
        }
    )
    plan = SideTable.measure(
        targets.join(_find_sampling_cutoffs(doc_hashes, targets), "source_key", "left")
    )
    docs_with_plan = lookup_join(wrapped_docs, plan, ["source_key"], "draw")
    copies = expr("epochs + if(draw < cutoff, 1, 0)")
    docs_with_copies = docs_with_plan.withColumns(
        {"copies": copies, "taken": copies * col("size")}
    )
    return docs_with_copies.select("row.*", *_ADDED_COLUMNS)


def mix_sources(docs: DataFrame, weights: DataFrame, **options: float) -> DataFrame:
    """Repeat each row of `docs`, unchanged, by the number of copies that `plan_mix` assigns it."""
    plan = plan_mix(
        wrap_in_row_struct(docs, "doc_id", "text", "source"), weights, **options
    )
    return plan.select("row", expr("explode(array_repeat(0, int(copies)))")).select(
        "row.*"
    )


def _source_key() -> Column:
    """Build a non-null join key from the source."""
    return expr("coalesce(concat('=', source), '')").alias("source_key")


def _water_fill(sources: DataFrame, total_words: float, max_epochs: float) -> DataFrame:
    """Add each source's `target` by water-filling: its weight times a shared level, up to its cap.

    Each iteration clamps the sources that exceed their cap and raises the level for the rest.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight").cast("double")
    level = 0.0
    while True:
        is_clamped = weight * level > cap
        clamped_words, unclamped_weight = sources.agg(
            F.sum(when(is_clamped, cap).otherwise(0)), F.sum(when(~is_clamped, weight))
        ).first()
        if (
            not unclamped_weight
            or (next_level := (total_words - clamped_words) / unclamped_weight) <= level
        ):
            return sources.withColumn("target", least(weight * level, cap))
        level = next_level


def _find_sampling_cutoffs(doc_hashes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash `cutoff` per source whose sample comes closest to the `missing` word count.

    Uses radix selection over per-digit sums, so no task has to sort a source's documents.
    """
    cutoff_buckets = targets.selectExpr("source_key", "missing", "0L AS digits")
    cumulative_window = Window.partitionBy("source_key").orderBy("digits")
    for shift in reversed(range(0, _DRAW_BITS, _DIGIT_BITS)):
        prefixes = SideTable.measure(
            cutoff_buckets.select("source_key", "missing", "digits")
        )
        cutoff_buckets = (
            lookup_join(doc_hashes, prefixes, ["source_key"], "draw")
            .filter(shiftright("draw", shift + _DIGIT_BITS) == col("digits"))
            .groupBy("source_key", "missing", shiftright("draw", shift).alias("digits"))
            .agg(F.sum("size").alias("size"))
            .withColumn(
                "missing",
                col("missing") - F.sum("size").over(cumulative_window) + col("size"),
            )
            .filter("missing >= 0 AND missing < size")
        )
    return cutoff_buckets.selectExpr(
        "source_key", "digits + if(2 * missing > size, 1, 0) AS cutoff"
    )
