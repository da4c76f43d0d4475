"""Helpers for building small test corpora. All words, languages and low-quality text are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit, timestamp_seconds

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "ka": "ka ki ku ma mi mu na ni ro ta te sa".split(),
    "st": "str ung sch lich ber gen ver öl äh zw pf".split(),
    "ел": "ел ов ка ни сть про жи вы да щу".split(),
}


def random_words(rng: random.Random, n: int, lang: str = "ka") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)
    ]


def random_prose(rng: random.Random, n_sentences: int, lang: str = "ka") -> str:
    """Generate random sentences of 8 to 14 words each."""
    sentences = (
        " ".join(random_words(rng, rng.randint(8, 14), lang))
        for _ in range(n_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def random_low_quality_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        word.upper() + rng.choice(["$$$", "!!", " |"])
        for word in random_words(rng, n_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples in schema order. Trailing columns may be omitted."""
    columns = ("doc_id", "text", "lang", "source", "n_chars")
    return make_df(spark, [dict(zip(columns, row)) for row in rows], DOCUMENT_SCHEMA)


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    labels = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in rows]
    return make_df(spark, labels, "doc_id long, quality int")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns with the value "extra", plus columns with edge-case names and types."""
    edge_case_columns = {
        "a.b`c": create_map(lit(1), lit(2)),
        "column_0": timestamp_seconds(lit(9)),
    }
    return df.withColumns(
        {**{name: lit("extra") for name in ("row", *names)}, **edge_case_columns}
    )


def reference_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component, by merging sets."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
