"""Test feed decoding from raw payloads and snapshot files."""

import gzip
import hashlib
from datetime import UTC, datetime

from stopclock.ingest.flatten import flatten_raw_fields
from stopclock.ingest.health import (
    FETCH_FAILED_MESSAGE,
    OUT_OF_RANGE_MESSAGE,
    build_poll_outcomes,
)
from stopclock.ingest.validation import deduplicate_polls
from stopclock.plans import feeds
from stopclock.schemas import FEEDS, SNAPSHOTS
from stopclock.sources.feed_codec import decode_snapshots
from stopclock.sources.snapshot_files import read_snapshot_files
from tests import wire
from tests.builders import (
    EIGHT_AM,
    EIGHT_AM_EPOCH,
    entity,
    make_feed,
    frame,
    read_rows,
    make_stop_update,
    write_dataset,
)
from tests.comparison import assert_rows_equal

VALID_PAYLOAD = wire.encode(make_feed(0, entity(make_stop_update())))

# Synthetic corrupt payloads.
TRUNCATED_PAYLOAD = VALID_PAYLOAD[:-3]
TRUNCATED_GZIP_PAYLOAD = gzip.compress(VALID_PAYLOAD)[:-6]
ERROR_PAGE = b"<html><body>503 Service Unavailable</body></html>"
INVALID_UTF8_PAYLOAD = VALID_PAYLOAD.replace(b"T1", b"\xff\xfe")


def decode(spark, *payloads):
    snapshots = [
        wire.make_snapshot(make_feed(id), payload=payload)
        for id, payload in enumerate(payloads)
    ]
    return decode_snapshots(frame(spark, SNAPSHOTS, snapshots))


def test_decoded_sample_payloads_match_reference_decoder(spark, sample_dir):
    expected = frame(spark, FEEDS, map(wire.decoded, read_rows(sample_dir, SNAPSHOTS)))
    assert_rows_equal(
        feeds.feed_decode(spark, sample_dir),
        flatten_raw_fields(deduplicate_polls(expected)),
    )


def test_round_trip_preserves_edge_case_feeds(spark, messy_dir):
    source_feeds = [
        poll | {"decode_error": None}
        for poll in read_rows(messy_dir, FEEDS)
        if not poll["decode_error"]
    ]
    expected = flatten_raw_fields(deduplicate_polls(frame(spark, FEEDS, source_feeds)))
    assert_rows_equal(feeds.feed_decode(spark, messy_dir), expected)


def test_distinguishes_missing_fields_from_zero_and_empty_values(spark):
    stops = (
        make_stop_update("", 0, 0, departure={"delay": -5, "time": 0}),
        make_stop_update(None, None, None),
    )
    feed = make_feed(
        0, {}, entity(trip_id=None), entity(*stops, direction_id=0, vehicle={"id": ""})
    )
    poll = (True, EIGHT_AM_EPOCH)
    trip = (True, "T1", "R1", 0, "20241007", "", None)
    assert_rows_equal(
        flatten_raw_fields(decode(spark, wire.encode(feed))),
        [
            (0, 0, -1, *poll, False, *[None] * 12),
            (0, 1, -1, *poll, True, None, "R1", None, "20241007", *[None] * 8),
            (0, 2, 0, *poll, *trip, 0, "", 0, None, -5, 0),
            (0, 2, 1, *poll, *trip, *[None] * 6),
        ],
    )


def test_corrupt_payloads_are_flagged_and_yield_no_partial_data(spark):
    unknown_field = VALID_PAYLOAD + wire.encode_length_delimited(1000, b"an extension")
    valid_payloads = (VALID_PAYLOAD, gzip.compress(VALID_PAYLOAD), unknown_field)
    invalid_payloads = (
        None,
        TRUNCATED_PAYLOAD,
        TRUNCATED_GZIP_PAYLOAD,
        ERROR_PAGE,
        INVALID_UTF8_PAYLOAD,
    )
    actual = flatten_raw_fields(decode(spark, b"", *valid_payloads, *invalid_payloads))
    expected = (
        [(True, -1, None)]
        + [(True, 0, EIGHT_AM_EPOCH)] * len(valid_payloads)
        + [(False, -1, None)] * len(invalid_payloads)
    )
    assert_rows_equal(
        actual.select("snapshot_id", "decoded", "entity_pos", "header_timestamp"),
        [(id, *row) for id, row in enumerate(expected)],
    )


def test_builds_health_row_for_each_poll_outcome(spark):
    epoch_ms_update = make_stop_update(arrival={"time": EIGHT_AM_EPOCH * 1000})
    stops = (make_stop_update(), make_stop_update(), make_stop_update(stop_id=""))
    error_fields = (None, OUT_OF_RANGE_MESSAGE)
    cases = [
        (
            make_feed(0, entity(*stops), entity(*stops, route_id="")),
            ("ok", 2, 40, None, EIGHT_AM),
        ),
        (make_feed(0, header=None), ("ok", 0, 40, None, datetime(1970, 1, 1))),
        (
            make_feed(0, entity(epoch_ms_update, start_date="")),
            ("ok", 0, 40, None, EIGHT_AM),
        ),
        (make_feed(0, entity(direction_id=255)), ("ok", 0, 40, None, EIGHT_AM)),
        (
            make_feed(0, entity(*stops, direction_id=255)),
            ("out_of_range", 2, *error_fields, EIGHT_AM),
        ),
        (
            make_feed(0, entity(make_stop_update(sequence=2**32 - 1))),
            ("out_of_range", 1, *error_fields, EIGHT_AM),
        ),
        (
            make_feed(0, entity(epoch_ms_update)),
            ("out_of_range", None, *error_fields, EIGHT_AM),
        ),
        (
            make_feed(0, header={"timestamp": 2**64 - 1}),
            ("out_of_range", None, *error_fields, None),
        ),
    ]
    payloads = [wire.encode(feed) for feed, _ in cases] + [None, TRUNCATED_PAYLOAD]
    expected = [row for _, row in cases] + [
        ("fetch_failed", None, None, FETCH_FAILED_MESSAGE, None)
    ] * 2
    actual = build_poll_outcomes(decode(spark, *payloads))
    assert_rows_equal(
        actual.selectExpr(
            "snapshot_id",
            "process_duration_ms >= 0",
            "outcome",
            *feeds.POLL_RESULT_COLUMNS
        ),
        [(id, row[0] == "ok" or None, *row) for id, row in enumerate(expected)],
    )


def test_snapshot_scan_matches_landed_payloads(spark, tmp_path):
    payloads = {
        -1: VALID_PAYLOAD,
        2: gzip.compress(VALID_PAYLOAD),
        3: b"",
        4: TRUNCATED_GZIP_PAYLOAD,
        5: None,
    }
    snapshots = [
        wire.make_snapshot(make_feed(id, at=EIGHT_AM_EPOCH + 0.9), payload=p)
        for id, p in payloads.items()
    ]
    data_dir = write_dataset(tmp_path, feed_snapshots=snapshots * 2)
    valid_metadata = (
        True,
        len(VALID_PAYLOAD),
        hashlib.sha256(VALID_PAYLOAD).hexdigest(),
    )
    assert_rows_equal(
        feeds.snapshot_scan(spark, data_dir),
        [
            (-1, EIGHT_AM, *valid_metadata),
            (2, EIGHT_AM, *valid_metadata),
            (3, EIGHT_AM, True, 0, hashlib.sha256().hexdigest()),
            (4, EIGHT_AM, False, None, None),
        ],
    )


def test_filenames_without_id_use_local_time_and_invalid_names_yield_null_payload(
    spark, tmp_path
):
    (tmp_path / "20241007").mkdir()
    for name in (
        "trip_updates_20241007_090000.pb.gz",
        "trip_updates_soon.pb.gz",
        "notes.txt",
    ):
        (tmp_path / "20241007" / name).write_bytes(gzip.compress(VALID_PAYLOAD))
    rows = (
        read_snapshot_files(spark, str(tmp_path), "Europe/London").toArrow().to_pylist()
    )
    valid_row, invalid_row = sorted(rows, key=lambda row: row["payload"] is None)
    assert valid_row["snapshot_id"] == 20241007090000
    assert valid_row["observed_ts"] == EIGHT_AM.replace(tzinfo=UTC)
    assert invalid_row["payload"] is None and invalid_row["observed_ts"] is not None
