"""Test language identification on held-out text in synthetic languages."""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from fleetlens.llm.language_id import fit_language_filters
from tests.llm.corpus import SYLLABLES, documents, random_prose, with_extra_columns
from tests.support import rows


def make_multilingual_docs(
    rng: random.Random, n_docs: int, n_sentences: int
) -> list[tuple]:
    languages = rng.choices(list(SYLLABLES), k=n_docs)
    return [
        (doc_id, random_prose(rng, n_sentences, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def filters(spark):
    ignored_rows = [(None, None, "xx"), (None, "no language", None)]
    docs = documents(
        spark, make_multilingual_docs(random.Random(0), 300, 10) + ignored_rows
    )
    return fit_language_filters(
        with_extra_columns(docs, "n", "ngram", "place"), max_docs=80
    )


def test_identifies_language_of_held_out_sentences(spark, filters):
    predictions_df = filters.identify(
        documents(spark, make_multilingual_docs(random.Random(1), 300, 1))
    )
    predictions = rows(predictions_df, "lang", "lang_pred", "score")
    assert len(predictions) == 300
    assert all(
        lang == predicted and 0.8 < score <= 1 for lang, predicted, score in predictions
    )


def test_allocates_one_filter_slice_per_eight_languages(spark):
    alphabets = [[chr(0x4E00 + 10 * n + k) for k in range(5)] for n in range(19)]
    rng = random.Random(0)
    docs = documents(
        spark,
        [
            (n, "".join(rng.choices(alphabet, k=300)), f"l{n}")
            for n, alphabet in enumerate(alphabets)
        ],
    )
    fitted_filters = fit_language_filters(docs)
    assert len(fitted_filters.cells) == 3
    assert (
        fitted_filters.identify(docs).filter("lang_pred = lang AND score = 1").count()
        == 19
    )


def test_corrects_for_false_positives_of_saturated_filter(spark, filters):
    noise = np.random.default_rng(0).random(filters.cells.shape) < 0.9
    rates = np.append(0.9**3, filters.false_positive_rates[1:])
    cells = filters.cells | noise * np.uint8(0x80)
    saturated_filters = replace(filters, cells=cells, false_positive_rates=rates)
    rng = random.Random(0)
    unseen_text = "".join(chr(0x4E00 + rng.randrange(999)) for _ in range(3000))
    text = f"{random_prose(rng, 25, filters.languages[1])} {unseen_text}"
    (prediction,) = saturated_filters.identify(documents(spark, [(0, text)])).collect()
    assert (
        prediction.lang_pred == filters.languages[1] and 0.2 < prediction.score < 0.9**3
    )


def test_handles_edge_case_rows_and_extra_columns(spark, filters):
    rng = random.Random(2)
    mixed_language_text = (
        f"{random_prose(rng, 2000, 'st')} {random_prose(rng, 6000, 'ел')}"
    )
    texts = [
        None,
        "",
        "12 + 3 = 15 😀",
        mixed_language_text,
        "KAMINA TAROSA",
        "ωψξ φχθ",
    ]
    docs = with_extra_columns(
        documents(spark, [(None, None), *enumerate(texts)]), "Score", "lang_pred"
    )
    predictions = rows(filters.identify(docs), "doc_id", "lang_pred", "score")
    assert [row[1:] for row in predictions[:4]] == [("und", 0)] * 4
    assert [row[1] for row in predictions[4:6]] == ["ел", "ka"]
    assert predictions[6][1:] == (filters.languages[0], 0)
    assert rows(filters.identify(docs.limit(0))) == []
    untrained_predictions_df = fit_language_filters(docs.limit(0)).identify(docs)
    assert set(rows(untrained_predictions_df, "lang_pred", "score")) == {("und", 0)}


def test_scores_approximate_exact_ngram_set_scores(spark):
    def count_ngrams(text: str) -> Counter:
        padded = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
        return Counter(
            padded[i : i + n] for n in (2, 3, 5) for i in range(len(padded) - n + 1)
        )

    rng = random.Random(5)
    training_rows = make_multilingual_docs(rng, 60, 10)
    freqs_by_lang = {}
    for lang in SYLLABLES:
        counts = sum(
            (
                count_ngrams(text)
                for _, text, doc_lang in training_rows
                if doc_lang == lang
            ),
            Counter(),
        )
        freqs_by_lang[lang] = Counter(
            {ngram: n / counts.total() for ngram, n in counts.items()}
        )
    max_freqs = freqs_by_lang["ka"] | freqs_by_lang["st"] | freqs_by_lang["ел"]
    vocabs = {
        lang: {g for g in freqs if freqs[g] >= 0.2 * max_freqs[g]}
        for lang, freqs in freqs_by_lang.items()
    }

    texts = [
        f"{text} {random_prose(rng, 1, 'st')}"
        for _, text, _ in make_multilingual_docs(rng, 30, 5)
    ]
    fitted_filters = fit_language_filters(documents(spark, training_rows))
    predictions_df = fitted_filters.identify(documents(spark, enumerate(texts)))
    for text, lang, score in rows(predictions_df, "text", "lang_pred", "score"):
        ngram_counts = count_ngrams(text)
        expected = {
            name: sum(ngram_counts[g] for g in vocab) / ngram_counts.total()
            for name, vocab in vocabs.items()
        }
        assert lang == max(expected, key=expected.get) and score == pytest.approx(
            expected[lang], abs=0.005
        )
