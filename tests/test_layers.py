"""Tests for layered table commits: atomicity, I/O cost, and concurrent reads and writes."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import explode, lit, sequence

from stopclock.ingest.flatten import flatten
from stopclock.ingest.upsert import copy_facts, upsert_predictions
from stopclock.schemas import FACTS, FEEDS, TableSpec
from stopclock.session import overridden
from stopclock.sources import layers
from stopclock.sources.files import Location
from stopclock.sources.layers import Layer, WriteConflict
from stopclock.sources.warehouse import Warehouse
from tests.builders import MONDAY, entity, make_fact, make_feed, frame, make_stop_update
from tests.comparison import assert_rows_equal

TUESDAY = MONDAY + timedelta(days=1)
NOTES = TableSpec(
    "notes",
    {"day": "date", "id": "int", "age": "int", "text": "string"},
    ("day", "id"),
    (),
    "day",
)


def notes(spark, *rows):
    return frame(spark, NOTES, (dict(zip(NOTES.columns, row)) for row in rows))


def open_notes_table(warehouse):
    return warehouse.layered(NOTES, NOTES.key, ["age"])


def total_parquet_bytes(folder: str) -> int:
    return sum(path.stat().st_size for path in Path(folder).rglob("*.parquet"))


def make_large_partition(day) -> list[tuple]:
    rng = Random(2)
    return [(day, id, 5, rng.randbytes(50).hex()) for id in range(100, 600)]


def count_layer_scans(df, layer: Layer, capsys) -> int:
    with overridden(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        df.explain()
    return capsys.readouterr().out.count(f"layer={layer.folder}/")


def test_mixed_batches_match_sequential_upserts_across_compactions(
    warehouse, monkeypatch
):
    monkeypatch.setattr(layers, "MAX_LAYERS", 3)
    rng = Random(1)
    table = open_notes_table(warehouse)
    expected = {(MONDAY, id): (5, rng.randbytes(50).hex()) for id in range(500)}
    table.commit(
        notes(warehouse.spark, *((*key, *row) for key, row in expected.items()))
    )
    for batch in range(9):
        keep_newer = rng.random() < 0.6
        keys = {(rng.choice([MONDAY, TUESDAY]), rng.randrange(8)) for _ in range(12)}
        rows = {key: (rng.randrange(10), str(batch)) for key in sorted(keys)}
        batch_df = notes(warehouse.spark, *((*key, *row) for key, row in rows.items()))
        table.commit(batch_df, keep_newer)
        for key, row in rows.items():
            if not keep_newer or row[0] >= expected.get(key, row)[0]:
                expected[key] = row
        assert_rows_equal(
            open_notes_table(warehouse).read(),
            [(*key, *row) for key, row in expected.items()],
        )
        assert all(len(stack) <= 3 for stack in table.latest().stacks.values())
    assert table.latest().stacks[f"day={MONDAY}"][0].version == 1

    uncompacted_df = table.read()
    table.compact([MONDAY, TUESDAY])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert_rows_equal(table.read(), uncompacted_df)


def test_base_layer_is_rescanned_only_for_keep_newer_commits(spark, warehouse, capsys):
    table = open_notes_table(warehouse)
    days = (MONDAY, TUESDAY)
    for day in days:
        table.commit(notes(spark, *make_large_partition(day), (day, 1, 5, "stored")))
        table.commit(notes(spark, (day, 1, 0, "older")), keep_newer=day == TUESDAY)
    base_layers = [table.latest().stacks[f"day={day}"][0] for day in days]
    assert [
        count_layer_scans(table.read(), layer, capsys) for layer in base_layers
    ] == [1, 2]
    assert_rows_equal(
        table.read().where("id = 1"),
        [(MONDAY, 1, 0, "older"), (TUESDAY, 1, 5, "stored")],
    )


def test_upsert_preserves_null_keys_and_unmatched_duplicates_in_base_layer(
    spark, warehouse
):
    table = open_notes_table(warehouse)
    retained_rows = [
        *make_large_partition(MONDAY),
        (MONDAY, None, 5, None),
        *[(MONDAY, 1, 5, "copy")] * 2,
    ]
    table.commit(notes(spark, *retained_rows, *[(MONDAY, 2, 5, "replaced")] * 2))
    new_rows = [(MONDAY, None, 0, "no id"), (MONDAY, 2, None, "")]
    table.commit(notes(spark, *new_rows, *new_rows))
    assert table.commit(notes(spark)) == []
    assert_rows_equal(table.read(), [*retained_rows, *new_rows])


def test_commit_markers_without_replace_flag_are_read_correctly(spark, warehouse):
    table = open_notes_table(warehouse)
    table.commit(
        notes(
            spark,
            *make_large_partition(MONDAY),
            (MONDAY, 1, 5, "old"),
            (MONDAY, 2, 5, "kept"),
        )
    )
    table.commit(notes(spark, (MONDAY, 1, 0, "new")))
    table.commit(notes(spark, (MONDAY, 2, 0, "late")), keep_newer=True)
    marker = max(Path(table.path, "commits").glob("*.json"))
    stacks = {
        name: [layer[:3] for layer in stack]
        for name, stack in table.latest().stacks.items()
    }
    marker.write_text(json.dumps([stacks, {}]))
    assert_rows_equal(
        open_notes_table(warehouse).read().where("id < 3").select("text"),
        [("new",), ("kept",)],
    )


def test_compaction_write_amplification_is_bounded_over_one_day_of_polls():
    stack, rewritten_size = [], 0
    for version in range(1440):
        stack.append(Layer(version, "", 1))
        if len(stack) > layers.MAX_LAYERS:
            layers_to_compact = layers._select_layers_to_compact(stack)
            size = sum(layer.size for layer in layers_to_compact)
            stack[-len(layers_to_compact) :] = [Layer(version, "", size)]
            rewritten_size += size
    assert rewritten_size < 6 * 1440


def test_upsert_bytes_written_are_independent_of_partition_size(spark, tmp_path):
    bytes_written = []
    poll_df = frame(spark, FEEDS, [make_feed(1, entity(make_stop_update()))])
    for visit_count in 1000, 20_000:
        facts = Warehouse(spark, str(tmp_path / str(visit_count))).facts
        sequences = explode(sequence(lit(1), lit(visit_count)))
        copy_facts(
            facts,
            frame(spark, FACTS, [make_fact()]).withColumn("stop_sequence", sequences),
        )
        bytes_before = total_parquet_bytes(facts.path)
        upsert_predictions(facts, flatten(poll_df), keep_newer=True)
        bytes_written.append(total_parquet_bytes(facts.path) - bytes_before)
        assert_rows_equal(
            facts.read().selectExpr("count(*)", "count(arrival_delay)"),
            [(visit_count, 1)],
        )
    assert bytes_written[0] == bytes_written[1]


def test_failed_commit_is_invisible_to_readers_and_retry_succeeds(
    spark, warehouse, monkeypatch
):
    def fail_mid_write(marker: Location, text: str) -> bool:
        Path(marker.uri.removeprefix("file:") + ".draft").write_text(text[:10])
        raise OSError("storage went away")

    old_rows = [(MONDAY, 1, 0, "old")]
    new_rows = [(MONDAY, 1, 0, "new"), (TUESDAY, 1, 0, "new")]
    open_notes_table(warehouse).commit(notes(spark, *old_rows))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "create_once", fail_mid_write)
        open_notes_table(warehouse).commit(notes(spark, *new_rows))
    before_retry_df = open_notes_table(warehouse).read()
    assert open_notes_table(warehouse).commit(notes(spark, *new_rows)) == [
        MONDAY,
        TUESDAY,
    ]
    assert_rows_equal(before_retry_df, old_rows)
    assert_rows_equal(open_notes_table(warehouse).read(), new_rows)
    assert len(open_notes_table(warehouse).unused_folders()) == 1


def test_commit_based_on_stale_version_raises_write_conflict(spark, warehouse):
    first_writer = open_notes_table(warehouse)
    second_writer = open_notes_table(warehouse)
    stale_version = second_writer.latest()
    first_writer.commit(
        notes(spark, (MONDAY, 1, 0, "first")), based_on=first_writer.latest()
    )
    with pytest.raises(WriteConflict):
        second_writer.commit(
            notes(spark, (MONDAY, 1, 0, "second")), based_on=stale_version
        )
    assert_rows_equal(second_writer.read().select("text"), [("first",)])


def test_exactly_one_concurrent_writer_creates_marker(spark, tmp_path):
    marker = Location(spark, str(tmp_path / "with space" / "marker"))
    with ThreadPoolExecutor(8) as pool:
        created = list(pool.map(marker.create_once, map(str, range(32))))
    assert created.count(True) == 1 and marker.read_text() == str(created.index(True))


def test_opening_plain_partitioned_table_as_layered_raises(spark, warehouse):
    warehouse.table(NOTES).append(notes(spark, (MONDAY, 1, 0, "plain")))
    with pytest.raises(ValueError, match="import"):
        open_notes_table(warehouse)
