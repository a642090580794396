"""Tests for output tables, scratch storage and topics."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, lit, raise_error

from tapeline.sources.topics import (
    FolderTopic,
    from_kafka_records,
    to_kafka_records,
    find_unpublished_messages,
)
from tapeline.storage import tables
from tapeline.storage.folders import ManagedFolder
from tapeline.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from tapeline.storage.tables import KeyedTable, StateTable, Table
from tests.support import MARKET_OPEN, make_df, collect_sorted_rows

SCHEMA = "key string, value int"
OUTGOING_SCHEMA = (
    "key string, position bigint, headers map<string, string>, payload string"
)


@pytest.fixture
def rows(spark):
    return lambda **values: make_df(spark, list(values.items()), SCHEMA).coalesce(1)


def test_append_is_idempotent_per_token_and_readable_as_parquet(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, partition_by=["key"])
    assert table.read().isEmpty()
    table.append(rows(a=1), "first")
    table.append(rows(a=2), "first")
    table.append(rows(b=3), "second")
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(str(tmp_path)), "key", "value")
        == [("a", 1), ("b", 3)]
    )


def test_failed_write_or_validation_preserves_existing_rows(spark, tmp_path, rows):
    def fail_validation(staged_df):
        raise ValueError(staged_df.count())

    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(rows(a=1))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(1).select(
                lit("b").alias("key"), raise_error("lost").cast("int").alias("value")
            )
        )
    with pytest.raises(ValueError, match="2"):
        table.replace(rows(b=2, c=3), fail_validation)
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.replace(rows(d=4))
    assert collect_sorted_rows(table.read()) == [("d", 4)]


def test_replace_preserves_unrelated_files(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("keep me")
    Table(spark, str(tmp_path), SCHEMA).replace(rows(a=1))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_append_rejects_rows_missing_a_schema_column(spark, tmp_path, rows):
    with pytest.raises(Exception, match="value"):
        Table(spark, str(tmp_path), SCHEMA).append(rows(a=1).drop("value"))


def test_last_upsert_wins_across_compactions(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=2)
    for change_id, change in enumerate(
        [{"a": 5, "b": 5}, {"a": 1}, {"b": None}, {"c": 3}]
    ):
        table.upsert(rows(**change), f"change-{change_id}")
    table.upsert(rows(a=9), "change-0")
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", None), ("c", 3)]
    assert table.commits()[-1].generation == 1


def test_merging_stream_commits_preserves_batch_idempotency(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_COMMITS", 3)
    log_table = Table(spark, f"{tmp_path}/log", SCHEMA)
    keyed_table = KeyedTable(spark, f"{tmp_path}/latest", SCHEMA, ["key"])
    for batch_id in [*range(11), 10, 4]:
        for table in log_table, keyed_table:
            table.append(rows(a=batch_id), f"batch-{batch_id}-of-one")
    assert collect_sorted_rows(log_table.read()) == collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/log"), "key", "value"
    )
    assert collect_sorted_rows(log_table.read()) == [
        ("a", batch_id) for batch_id in range(11)
    ] and collect_sorted_rows(keyed_table.read()) == [("a", 10)]
    assert len(log_table.commits()) == len(keyed_table.commits()) == 3

    log_table.append(rows(), "batch-11-of-one")
    assert len(log_table.commits()) == 3 and not list(tmp_path.glob("log/_staging/*"))


def test_interrupted_commit_merge_adds_no_duplicates_and_preserves_other_runs(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_COMMITS", 2)
    table = Table(spark, str(tmp_path), SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(ManagedFolder, "remove", lambda folder: None)
        for batch_id in range(2):
            table.append(rows(a=batch_id), f"batch-{batch_id}-of-one")
    reopened_table = Table(spark, str(tmp_path), SCHEMA)
    for batch_id in range(1, 4):
        reopened_table.append(rows(a=batch_id), f"batch-{batch_id}-of-one")
    reopened_table.discard_replaced()
    assert collect_sorted_rows(reopened_table.read()) == [
        ("a", batch_id) for batch_id in range(4)
    ]
    assert len(reopened_table.replaced_paths()) == 2


def test_precedence_overrides_write_order(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], precedence=col("value"))
    table.upsert(rows(a=5))
    table.upsert(rows(a=1))
    assert collect_sorted_rows(table.read()) == [("a", 5)]


def test_retried_batch_starts_from_previous_state(spark, tmp_path, rows):
    state = StateTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(4):
        state.save(rows(a=batch_id), f"batch-{batch_id}")
    assert collect_sorted_rows(state.before("batch-3")) == [("a", 2)]
    assert collect_sorted_rows(state.before("batch-4")) == [("a", 3)]
    assert len(state.commits()) == 2


def test_scratch_files_use_shared_folder_and_are_deleted_on_scope_exit(spark, rows):
    with scratch_scope():
        scratch_file = Path(urlsplit(materialize(rows(a=1)).inputFiles()[0]).path)
        assert (
            scratch_file.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
            and scratch_file.exists()
        )
    assert not scratch_file.exists()


def test_cluster_requires_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_folder_topic_offsets_increase_and_reset_on_replace(spark, tmp_path):
    def make_messages(*positions):
        return make_df(
            spark, [("A", n, None, str(n)) for n in positions], OUTGOING_SCHEMA
        )

    topic = FolderTopic(spark, str(tmp_path))
    topic.publish(make_messages(3, 1, 2))
    topic.publish(make_messages(0))
    assert [
        payload
        for _, payload in collect_sorted_rows(topic.read(), "msg_offset", "payload")
    ] == ["1", "2", "3", "0"]
    topic.replace(make_messages(7))
    assert collect_sorted_rows(topic.read(), "msg_offset", "payload") == [(7, "7")]


def test_messages_round_trip_through_kafka_records(spark):
    outgoing_df = make_df(spark, [("A", 1, {"line_no": "1"}, "é")], OUTGOING_SCHEMA)
    records_df = to_kafka_records(outgoing_df).select(
        col("key").cast("binary"),
        col("value").cast("binary"),
        "headers",
        lit(2).alias("partition"),
        lit(10).cast("bigint").alias("offset"),
        lit(MARKET_OPEN).alias("timestamp"),
    )
    assert [tuple(row) for row in from_kafka_records(records_df, 3).collect()] == [
        (32, MARKET_OPEN, "A", {"line_no": "1"}, "é")
    ]
    with pytest.raises(Exception, match="more than 1 partition"):
        from_kafka_records(records_df).collect()


def test_publishing_is_parallel_and_resumable_after_crash(spark):
    outgoing_df = make_df(
        spark,
        [(f"S{n % 7}", n, {"line_no": str(n)}, "same") for n in range(40)],
        OUTGOING_SCHEMA,
    ).repartition(5)
    assert to_kafka_records(outgoing_df, partitions=4).rdd.getNumPartitions() == 4
    assert to_kafka_records(outgoing_df, ordered=False).rdd.getNumPartitions() == 5

    unpublished_df = find_unpublished_messages(
        outgoing_df, outgoing_df.filter("position < 30")
    )
    assert collect_sorted_rows(unpublished_df, "position") == [
        (n,) for n in range(30, 40)
    ]
    with pytest.raises(RuntimeError, match="other messages"):
        find_unpublished_messages(
            outgoing_df, outgoing_df.withColumn("payload", lit("another"))
        )
