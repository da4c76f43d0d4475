"""Test byte-level BPE for parity with tiktoken and for lossless round trips."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from fleetlens.llm.bpe import SPLIT_PATTERN, BytePairCodec
from fleetlens.llm.queries import VOCABULARY_FILE
from tests.builders import make_df
from tests.llm.corpus import SYLLABLES, documents, random_prose, with_extra_columns
from tests.support import rows

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec.from_file(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


@pytest.mark.parametrize("batch_bytes", [20_000, 2**23])
def test_token_ids_match_tiktoken_and_round_trip(spark, codec, batch_bytes):
    rng = random.Random(0)
    tokens = codec.tokens.to_pylist()
    edge_cases = [
        *" \n\t\r\x1c\x85 　\0aA0.=-é東😀",
        "'s",
        "'LL",
        "é",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        *(random_prose(rng, 30, lang) for lang in SYLLABLES),
        *("".join(rng.choices(edge_cases, k=n)) for n in range(200)),
        *(
            piece * n
            for piece in ("a", "ab", "=", " ", "0", "\n")
            for n in range(1, 70)
        ),
        *(
            b"".join(rng.choices(tokens, k=80)).decode(errors="ignore")
            for _ in range(300)
        ),
        "".join(rng.choices("aab", k=30_000)),
        random_prose(rng, 10_000),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference_encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    round_trip_df = codec.decode(
        codec.encode(documents(spark, enumerate(texts)), batch_bytes)
    )
    actual = rows(round_trip_df, "doc_id", "token_ids", "n_tokens", "decoded")
    assert len(actual) == len(texts)
    for (_, packed_ids, n_tokens, decoded), text in zip(actual, texts):
        expected = reference_encoding.encode_ordinary(text or "")
        assert np.frombuffer(
            packed_ids, "<u4"
        ).tolist() == expected and n_tokens == len(expected)
        assert decoded == (text or "").encode()


def test_handles_edge_case_rows_and_extra_columns(spark, codec):
    docs = with_extra_columns(
        documents(spark, [(None, None)] * 2), "N_tokens", "decoded"
    )
    round_trip_df = codec.round_trip(docs)
    assert (
        rows(round_trip_df, "token_ids", "n_tokens", "decoded", "row")
        == [(b"", 0, b"", "extra")] * 2
    )
    assert rows(codec.decode(codec.encode(docs.limit(0)))) == []
    assert rows(codec.decode(make_df(spark, [{}], "token_ids binary"))) == [(None, b"")]
    with pytest.raises(Exception, match="out of bounds"):
        codec.decode(
            make_df(spark, [{"token_ids": b"\xff" * 4}], "token_ids binary")
        ).collect()


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, {**BYTE_VOCAB, b"ab": 300}, {**BYTE_VOCAB, b"abc": 256}]
)
def test_rejects_invalid_merge_ranks(ranks):
    with pytest.raises(ValueError):
        BytePairCodec.from_ranks(ranks)
