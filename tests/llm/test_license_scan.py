"""Test license scanning on synthetic documents against brute-force block-to-template matching."""

from __future__ import annotations

import random
import re
import textwrap

from fleetlens.llm.license_notices import NOTICES, NoticeTemplate
from fleetlens.llm.license_scan import find_templates, build_notice_table, scan_licenses
from tests.llm.corpus import documents, random_prose, with_extra_columns
from tests.support import rows


def test_template_join_matches_brute_force(spark, layout):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(40)]

    def sample_words(n: int) -> list[str]:
        return rng.choices(vocabulary, [1 / rank for rank in range(1, 41)], k=n)

    texts = [sample_words(rng.randint(0, 150)) for _ in range(60)]
    templates = [sample_words(n) for n in (1, 2, 3, 4, 5, 8, 9, 16, 17, 30)] + [
        [*sample_words(9), "never"]
    ]
    expected = []
    for label, template in enumerate(templates):
        stride = next(2**n for n in range(1, 9) if 2**n >= len(template))
        for doc_id, text in enumerate(texts):
            for start in range(0, len(text), stride):
                overlap = len({*template} & {*text[start : start + 2 * stride]})
                template_size = len({*template})
                if 100 * overlap >= 70 * template_size:
                    expected.append(
                        (doc_id, start, str(label), overlap / template_size)
                    )

    notices = [
        NoticeTemplate(str(n), None, " ".join(template))
        for n, template in enumerate(templates)
    ]
    edge_cases = [
        notices[0],
        NoticeTemplate("no words", "", "..."),
        NoticeTemplate(None, None, None),
    ]
    notices_df = build_notice_table(spark, notices + edge_cases)
    actual = find_templates(
        documents(spark, enumerate(map(" ".join, texts))), notices_df, 70
    )
    assert rows(actual, "doc_id", "start", "label", "containment") == sorted(expected)
    assert len({label for _, _, label, _ in expected}) > 8


def test_labels_notices_regardless_of_wrapping_and_ignores_prose(spark, capsys):
    rng, texts, expected = random.Random(1), [], []
    for notice in NOTICES * 3:
        wrapped = "\n# ".join(textwrap.wrap(notice.text.upper(), 30))
        texts.append(
            f"{random_prose(rng, rng.randint(0, 5))} {wrapped} {random_prose(rng, 3)}"
        )
        expected.append({notice.label})
    reworded = (
        "Permission is hereby given, free of charge, to anyone" + NOTICES[21].text[59:]
    )
    texts += [reworded, "Released under the BSD License", random_prose(rng, 50)]
    expected += [{"mit"}, set(), set()]

    scanned_df = scan_licenses(documents(spark, enumerate(texts)))
    scanned_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
    actual = rows(scanned_df, "doc_id", "base_labels", "labels", "score")
    for (_, base_labels, labels, _), expected_labels in zip(
        actual, expected, strict=True
    ):
        assert labels == ",".join(
            sorted(expected_labels.union(filter(None, base_labels.split(","))))
        )
    scores = [score for *_, score in actual]
    assert set(scores[:-3]) == {1} and 0.8 < scores[-3] < 1 and scores[-2:] == [0, 0]


def test_matches_phrases_with_edge_case_rows_and_extra_columns(spark):
    data = [
        (0, None),
        (1, ""),
        (2, "CC_BY cc\n\nby; mit mit-License"),
        (3, "submit license, MİT license, apache licenses, cc by"),
        (4, "by " * 200_000 + "Apache License"),
        *[(5, "gnu general public license")] * 2,
        (5, "a"),
        (None, "mit license"),
    ]
    docs = with_extra_columns(documents(spark, data), "word", "place", "label", "score")
    assert rows(scan_licenses(docs).drop("labels", "score")) == [
        (0, 0, 0, None, None, ""),
        (1, 0, 0, None, None, ""),
        (2, 7, 3, 0, 5, "cc-by,mit"),
        (3, 7, 0, None, None, ""),
        (4, 200_002, 1, 200_000, 200_000, "apache"),
        (5, 4, 1, 0, 0, "gpl"),
    ]
    assert rows(scan_licenses(docs.limit(0), build_notice_table(spark, []), {})) == []
