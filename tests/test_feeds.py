"""Tests for feed fetches and messages. All malformed documents and payloads are synthetic."""

import json
import os

from docktide.operators import feeds, fetches, messages
from docktide.sources.archive import read_fetches
from docktide.sources.message_log import from_kafka_columns, to_kafka_columns
from tests.builders import (
    DAY0,
    INFO_URL,
    NOW,
    T0,
    call,
    calls,
    document,
    logged,
    message,
    collect_records,
    values,
)
from tests.comparison import assert_same_rows

STATUS_ENTRY = {
    "station_id": "123",
    "num_bikes_available": 5,
    "num_bikes_available_types": [{"mechanical": 3, "ebike": 2}],
    "num_docks_available": 15,
    "is_installed": 1,
    "is_returning": 1,
    "is_renting": 0,
    "last_reported": T0 - 30,
}
INFO_ENTRY = {
    "station_id": "123",
    "name": ' Quai "Élan" }',
    "lat": 48.123456789012345,
    "lon": -2.0,
    "capacity": 20,
    "stationCode": "007",
    "rental_methods": ["KEY", "CREDITCARD"],
}
TIMESTAMP_FIELDS = {"ingestion_timestamp": T0 + 5, "api_last_updated": T0}


def published(spark, *rows):
    records = collect_records(
        fetches.station_messages(calls(spark, rows)), "partition_id", "msg_offset"
    )
    return [
        (row["topic"], row["msg_key"].decode(), json.loads(row["msg_value"]))
        for row in records
    ]


def load_raw_records(spark, feed, *payloads):
    rows = [
        message(payload, offset, feed.topic) for offset, payload in enumerate(payloads)
    ]
    decoded_df = messages.decode_messages(logged(spark, rows))
    return collect_records(messages.raw_rows(decoded_df, feed, NOW), "msg_offset")


def test_fetch_log_assigns_first_matching_outcome(spark):
    cases = [
        (call(document(), fetch_error="timeout"), "timeout"),
        (call(None, fetch_error="Timeout", http_status=None), "network_error"),
        (call(document(), http_status=500), "http_error"),
        (call(document(), http_status=None), "http_error"),
        *(
            (call(body), "bad_json")
            for body in (None, "", "<html>", document()[:-1], "{'data':1}")
        ),
        *(
            (call(document() + suffix), "bad_json")
            for suffix in ("x", ",1", "]", ",2]", "{}")
        ),
        *(
            (call(body), "no_data")
            for body in ("[]", "null", "7", '{"data":null}', '{"data":[]}')
        ),
        (call('{"Data":{"stations":[]}}'), "no_data"),
        *(
            (call(document(data=data)), "no_stations")
            for data in ({}, {"stations": "[]"})
        ),
        (call('{ "data" :\n{"stations": [ ]} }\n'), "ok"),
        (call('{"ttl":1,"ttl":2,"data":{"stations":[]}}'), "ok"),
    ]
    rows = [row | {"fetch_id": index} for index, (row, _) in enumerate(cases)]
    log_records = collect_records(fetches.fetch_log(calls(spark, rows)), "fetch_id")
    assert [row["outcome"] for row in log_records] == [outcome for _, outcome in cases]
    assert [row["rejected_body"] for row in log_records] == [
        None if outcome == "ok" else row["body"] for row, outcome in cases
    ]


def test_message_fields_match_feed_schema(spark):
    assert published(
        spark,
        call(document(STATUS_ENTRY | {"name": "dropped"})),
        call(document(INFO_ENTRY | {"station_type": "docked"}), 2, INFO_URL),
        call(document(STATUS_ENTRY), 3, http_status=500),
    ) == [
        ("station-status", "123", STATUS_ENTRY | TIMESTAMP_FIELDS),
        ("station-info", "123", INFO_ENTRY | TIMESTAMP_FIELDS),
    ]


def test_only_entries_with_valid_station_id_are_published(spark):
    ids = ["", None, 1.5, 2.0, True, [1], 0, 123, " 4 ", 10**25, 123]
    entries = [
        {},
        None,
        7,
        json.dumps({"station_id": "9"}),
        *({"station_id": id_} for id_ in ids),
    ]
    sent_messages = published(spark, call(document(*entries)))
    assert [key for _, key, _ in sent_messages] == [
        "0",
        "123",
        " 4 ",
        str(10**25),
        "123",
    ]

    log_df = fetches.fetch_log(calls(spark, [call(document(*entries))]))
    (report,) = collect_records(fetches.run_report(log_df))
    assert (report["status_messages"], report["skipped_entries"], report["passed"]) == (
        5,
        10,
        False,
    )


def test_invalid_field_uses_default_without_affecting_others(spark):
    invalid_fields = {
        "num_bikes_available": "5",
        "num_docks_available": 2**31,
        "num_bikes_available_types": "[1]",
        "is_installed": {"on": 1},
        "is_renting": True,
        "last_reported": None,
    }
    expected_fields = dict.fromkeys(invalid_fields, 0) | {
        "num_bikes_available_types": [],
        "is_renting": 1,
    }
    sent_messages = published(
        spark,
        call(document(STATUS_ENTRY | invalid_fields, STATUS_ENTRY)),
        call(document({"station_id": 1}, last_updated="soon"), 2),
    )
    assert sent_messages[0][2] == STATUS_ENTRY | expected_fields | TIMESTAMP_FIELDS | {
        "last_reported": T0
    }
    assert sent_messages[1][2] == STATUS_ENTRY | TIMESTAMP_FIELDS
    assert (
        sent_messages[2][2]["last_reported"]
        == sent_messages[2][2]["api_last_updated"]
        == T0 + 5
    )


def test_encode_decode_round_trip(spark):
    messages_df = fetches.station_messages(
        calls(spark, [call(document(INFO_ENTRY), url=INFO_URL)])
    )
    (row,) = collect_records(
        messages.raw_rows(messages.decode_messages(messages_df), feeds.INFO, NOW)
    )
    row |= {
        "stationCode": row["station_code"],
        "rental_methods": json.loads(row["rental_methods"]),
    }
    assert {
        key: row[key] for key in INFO_ENTRY | TIMESTAMP_FIELDS
    } == INFO_ENTRY | TIMESTAMP_FIELDS


def test_lists_are_serialized_in_order_and_strings_pass_through(spark):
    inputs = [
        [{"mechanical": 3, "ebike": 2}],
        '[ {"ebike": 1} ]',
        "junk",
        {"ebike": 1},
        4,
        None,
    ]
    rows = load_raw_records(
        spark, feeds.STATUS, *({"num_bikes_available_types": value} for value in inputs)
    )
    assert [row["num_bikes_available_types"] for row in rows] == [
        '[{"mechanical":3,"ebike":2}]',
        '[ {"ebike": 1} ]',
        "junk",
        *["[]"] * 3,
    ]


def test_empty_object_is_loaded_with_defaults(spark):
    (row,) = load_raw_records(spark, feeds.STATUS, {})
    assert (row["station_id"], row["last_reported"], row["api_last_updated"]) == (
        "",
        0,
        0,
    )
    assert (row["ingestion_timestamp"], row["ingestion_date"]) == (
        NOW.timestamp(),
        DAY0,
    )


def test_coordinates_must_be_finite_numbers(spark):
    payloads = [
        b'{"lat": %b}' % value
        for value in (b"48", b"4.85e1", b'"48.5"', b"true", b"1e999")
    ]
    assert [row["lat"] for row in load_raw_records(spark, feeds.INFO, *payloads)] == [
        48,
        48.5,
        0,
        0,
        0,
    ]


def test_rejected_messages_include_raw_payload_and_reason(spark):
    cases = [
        (None, "empty"),
        (b"", "empty"),
        (b'{"name": "\xe9"}', "not_utf8"),
        (b'{"station_id": "1"', "bad_json"),
        (b'{"station_id": "1"} and more', "bad_json"),
        (b'{"lat": NaN}', "bad_json"),
        (b"null", "not_an_object"),
        (b"[{}]", "not_an_object"),
    ]
    rows = [message(payload, offset) for offset, (payload, _) in enumerate(cases)]
    rows += [message({}, 20), message({}, 21, "Station-Status")]
    rejected = collect_records(
        messages.get_rejected_messages(messages.decode_messages(logged(spark, rows))),
        "msg_offset",
    )
    assert [(row["msg_value"], row["outcome"]) for row in rejected] == [
        *cases,
        (b"{}", "other_topic"),
    ]


def test_field_audit_counts_every_message_for_each_field(spark):
    payloads = [
        {},
        *({"a": value} for value in (None, 1, 1.5, "1", False, [], {})),
        {"A": 1},
        b"junk",
    ]
    audit_df = messages.field_audit(
        logged(spark, [message(payload) for payload in payloads])
    )
    assert values(audit_df, *audit_df.columns[1:]) == [
        ("A", 8, 0, 1, 0, 0, 0, 0),
        ("a", 2, 1, 2, 1, 1, 1, 1),
    ]


def test_health_check_is_less_strict_than_validation(spark):
    rows = [
        call(document({}, None), 1, fetch_error="timeout"),
        call('{"message": "quota"}', 2),
        call("[]", 3),
        call(None, 4, INFO_URL, http_status=None),
    ]
    health_df = fetches.feed_health(fetches.validate_fetches(calls(spark, rows)))
    assert values(health_df, *health_df.columns[1:]) == [
        (1, 0, None, None, None, False),
        (3, 2, 0, 2, 1.0, False),
    ]


def test_raw_json_documents_are_read_as_fetches(spark, tmp_path):
    for name, entry in (
        ("station_status", STATUS_ENTRY),
        ("station_information", INFO_ENTRY),
    ):
        path = tmp_path / f"{name}.json"
        path.write_text(json.dumps(json.loads(document(entry)), indent=2))
        os.utime(path, (T0 + 5, T0 + 5))
    messages_df = fetches.station_messages(
        read_fetches(spark, str(tmp_path), "documents")
    )
    assert [
        json.loads(row["msg_value"]) for row in collect_records(messages_df, "topic")
    ] == [
        INFO_ENTRY | TIMESTAMP_FIELDS,
        STATUS_ENTRY | TIMESTAMP_FIELDS,
    ]


def test_kafka_column_mapping_round_trip(spark):
    messages_df = logged(spark, [message({"station_id": "1"}, offset=9)])
    kafka_df = to_kafka_columns(messages_df).selectExpr(
        "*",
        "0 AS partition",
        "9L AS offset",
        f"timestamp_seconds({T0 + 9}) AS timestamp",
    )
    assert_same_rows(from_kafka_columns(kafka_df), messages_df)
