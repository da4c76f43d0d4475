"""Tests for parsing and ingesting feed lines. All payloads, including malformed ones, are synthetic."""

from __future__ import annotations

import json
import os
from datetime import date

import pytest

from fleetlens.operators.feed import parse_feed
from fleetlens.plans.ingestion import ingest_feed, merge_feed
from fleetlens.scale.files import Location
from fleetlens.sources.documents import DocumentStore, quarantine_table, read_documents
from fleetlens.sources.place import Place
from tests.builders import make_document, documents, feed, naive_timestamp
from tests.support import assert_same_rows, read_table_directly, rows, stopped_at


def make_payload(
    doc_id: object = "a", ts: object = "2025-03-12T00:03:33Z", **fields
) -> str:
    return json.dumps({"_id": doc_id, "@timestamp": ts, **fields})


def make_payload_with_system(system_json: str) -> str:
    return make_payload(system=None).replace("null", system_json)


INVALID_PAYLOADS_BY_REASON = {
    "not_json_object": [
        None,
        "",
        " \n",
        "null",
        '"text"',
        f"[{make_payload()}]",
        make_payload()[:-1],
        make_payload() + " x",
        make_payload() + make_payload(),
        make_payload() + "," + make_payload(),
        make_payload() + "]",
        make_payload().replace('"', "'"),
        make_payload_with_system('{"load": {"1": NaN}}'),
        make_payload_with_system('{"load": {"1": "n/a"}')[:-1],
    ],
    "no_id": [
        "{}",
        make_payload(None),
        make_payload(""),
        make_payload(7),
        make_payload(["a"]),
        make_payload("", "never"),
    ],
    "bad_timestamp": [
        '{"_id": "a"}',
        make_payload(ts=1741737813),
        make_payload(ts="2025-03-12"),
        make_payload(ts="2025-03-12T00:03:33"),
        make_payload(ts="2025-02-30T00:00:00Z"),
        make_payload(ts="2025-0312T00:0330Z"),
        make_payload(ts="2025-03-12T00:0330Z"),
        make_payload(ts="2025-03-12T000330Z"),
        make_payload(ts="20250312T0003:30Z"),
        make_payload(ts="2025-03-12T25:00:00Z"),
        make_payload(ts="2025-03-12T00:00:00+25:00"),
        make_payload(ts="2025-03-12T00:00:00 Europe/Paris"),
        make_payload(ts="2025-03-12T00:00:00Z\n"),
        make_payload(ts="now", system="unavailable"),
    ],
    "bad_value": [
        make_payload_with_system('"unavailable"'),
        make_payload_with_system("[]"),
        make_payload_with_system('{"cpu": {"user": 0.5}}'),
        make_payload_with_system('{"load": {"1": "0.5"}}'),
        make_payload_with_system('{"load": {"1": "NaN"}}'),
        make_payload_with_system('{"load": {"1": ""}}'),
        make_payload_with_system('{"load": {"1": true}}'),
        make_payload_with_system('{"memory": {"actual": {"free": 5.0}}}'),
        make_payload_with_system('{"memory": {"actual": {"free": 1e3}}}'),
        make_payload_with_system(
            '{"memory": {"actual": {"free": 9223372036854775808}}}'
        ),
        '{"system": {"load": {"1": {"_id": 5}, "5": [1]}}, ' + make_payload()[1:],
    ],
    None: [
        make_payload(),
        f" \t{make_payload()}\r\n",
        make_payload(" "),
        make_payload()[:-1] + ', "beat": {"hostname": "h", "x": 1, "x": 2}}',
        make_payload()[:-1] + ', "beat": {"hostname": {"x": 1, "x": 2}}}',
        '{"beat": [{"_id": 5}, 1], "service": 3, "metricset": {"name": [{}]}, '
        + make_payload()[1:],
        make_payload(
            beat="not an object",
            service={"aim_of_use": 5},
            extra={"note": "x" * 100_000},
        ),
        make_payload(_misfit="an unknown field like any other"),
        make_payload_with_system(
            '{"cpu": null, "load": {"1": 3, "60": "unknown"}, "disk": []}'
        ),
        make_payload_with_system(
            '{"memory": {"actual": {"free": -9223372036854775808}}}'
        ),
    ],
}


def test_parse_feed_assigns_first_matching_rejection_reason(spark):
    cases = [
        (payload, reason)
        for reason, payloads in INVALID_PAYLOADS_BY_REASON.items()
        for payload in payloads
    ]
    actual = rows(
        parse_feed(feed(spark, [payload for payload, _ in cases])), "line_id", "reason"
    )
    assert [(cases[line_id][0], reason) for line_id, reason in actual] == cases


def test_parse_feed_normalizes_timestamp_and_index_day_to_utc(spark):
    expected_by_input = {
        "2025-03-11T19:03:33.043-05:00": "00:03:33.043",
        "2025-03-12T02:00:00+03:00": "2025-03-11 23:00",
        "2025-03-12T05:30:00,5+0530": "00:00:00.5",
        "2025-03-12T01:02+01": "00:02",
        "20250312T000333Z": "00:03:33",
        "2025-03-12T00:00:00.123456789Z": "00:00:00.123456",
    }
    parsed_df = parse_feed(
        feed(spark, [make_payload(ts=raw_ts) for raw_ts in expected_by_input])
    )
    expected = [
        (n, naive_timestamp(ts), naive_timestamp(ts).date())
        for n, ts in enumerate(expected_by_input.values())
    ]
    assert rows(parsed_df, "line_id", "ts", "index_day") == expected


def test_parse_feed_decodes_strings_and_nulls_non_string_values(spark):
    payload = make_payload(
        'i"d', beat={"hostname": "şube 東 "}, metricset={"name": 5}, service=[]
    )
    duplicate_key_payload = (
        make_payload()[:-1] + ', "beat": {"x": 1, "x": 2, "hostname": "h"}}'
    )
    parsed_df = parse_feed(feed(spark, [payload, duplicate_key_payload]))
    assert rows(parsed_df, "doc_id", "hostname", "metricset", "aim_of_use") == [
        ("a", "h", None, None),
        ('i"d', "şube 東 ", None, None),
    ]


def test_ingest_keeps_latest_record_and_is_idempotent(spark, tmp_path):
    store = DocumentStore(spark, f"{tmp_path}/d")
    quarantine = quarantine_table(spark, f"{tmp_path}/q")
    feed_df = feed(
        spark,
        [
            make_payload("a"),
            make_payload("a", "2025-03-11T10:00:00Z"),
            make_payload("a", "bad"),
            make_payload("b"),
            None,
        ],
    )
    for _ in range(2):
        assert ingest_feed(feed_df, store, quarantine) == (3, 2)
        assert rows(store.read(), "doc_id", "index_day") == [
            ("a", date(2025, 3, 11)),
            ("b", date(2025, 3, 12)),
        ]
        assert rows(quarantine.read(), "line_id", "payload") == [
            (2, make_payload("a", "bad")),
            (4, None),
        ]
    day_df = read_documents(spark, f"{tmp_path}/d", day=date(2025, 3, 11))
    assert rows(day_df, "doc_id") == [("a",)]
    assert_same_rows(store.read(date(2025, 3, 11)), day_df)
    assert sorted(os.listdir(store.table.path)) == [
        "index_day=2025-03-11",
        "index_day=2025-03-12",
    ]


def test_merge_moves_document_atomically_and_skips_unaffected_partitions(
    spark, tmp_path
):
    store = DocumentStore(spark, str(tmp_path))
    day_by_doc_id = {
        "moved": "2025-03-01",
        "neighbor": "2025-03-01",
        "elsewhere": "2025-03-02",
    }
    _, unaffected_path = store.table.append(
        documents(
            spark,
            [
                make_document("h", "cpu", ts, 1, doc_id)
                for doc_id, ts in day_by_doc_id.items()
            ],
        )
    )
    before_merge = store.read().toArrow()
    feed_df = feed(
        spark,
        [make_payload("moved"), make_payload("new"), make_payload("elsewhere", "bad")],
    )

    with stopped_at(Location, "move_to"):
        merge_feed(feed_df, store)
    assert_same_rows(store.read(), before_merge)

    assert rows(merge_feed(feed_df, store), "doc_id", "action", "hostname") == [
        ("elsewhere", "kept", "h"),
        ("moved", "replaced", None),
        ("neighbor", "kept", "h"),
        ("new", "inserted", None),
    ]
    assert os.path.exists(unaffected_path)
    after_merge = store.read().toArrow()
    with stopped_at(Location, "make_folder"):
        merge_feed(feed_df, store)
    assert_same_rows(merge_feed(feed_df, store).drop("action"), after_merge)
    assert_same_rows(
        read_table_directly(store.table).select(after_merge.column_names), after_merge
    )


@pytest.mark.parametrize("file_format", ["parquet", "json", "orc"])
def test_plain_files_are_read_with_the_declared_schema(spark, tmp_path, file_format):
    documents_df = documents(
        spark,
        [
            make_document("a", "load", "2025-03-11 23:59:59.5", [1, None, 5]),
            make_document(None, None, "00:00"),
        ],
    )
    options = {"timestampFormat": "dd.MM.yyyy HH:mm:ss.S"}
    documents_df.write.save(
        f"{tmp_path}/files", file_format, partitionBy="index_day", **options
    )
    source = Place(f"{tmp_path}/files", file_format, options)
    assert_same_rows(read_documents(spark, source), documents_df)
    assert read_documents(spark, source, date(2025, 3, 11)).count() == 1


def test_search_index_dump_is_read_as_documents(spark, tmp_path):
    payload = make_payload(
        beat={"hostname": "h"}, metricset={"name": "load"}, system={"load": {"5": 2}}
    )
    (tmp_path / "index.ndjson").write_text("\n".join([payload, "", payload]))
    dump_df = read_documents(spark, Place(str(tmp_path), "dump"))
    assert rows(dump_df.select("doc_id", "hostname", "metricset", "system.load.5")) == [
        ("a", "h", "load", 2)
    ]
