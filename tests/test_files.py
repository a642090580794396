"""Test file ingestion jobs against real directories. The corrupt lines are synthetic test data."""

import json

import pytest
from pyspark.sql.functions import col, lit, when

from tapeline.functions.records import parse_csv_fields
from tapeline.jobs import files
from tapeline.operators.csv_files import audit_files, parse_csv_records
from tapeline.operators.positional import Positions, parse_positional_lines
from tapeline.sinks.rows import line_quarantine_table
from tapeline.sources.text_files import read_lines
from tapeline.sources.topics import FolderTopic
from tapeline.storage.tables import Table
from tests.support import MARKET_OPEN, make_df, make_file_lines_df, collect_sorted_rows

INPUT_FILES = {
    "a.csv": [
        "# one row per ID",
        "ID,SecType,Date,Last,Trading time",
        "AAA.FR,E,12-02-2024,100,09:00:00.000",
        "#AAA.FR,E,12-02-2024,1,09:01:00.000",
        ",E,12-02-2024,1,09:01:00.000",
        "AAA.FR,E,12-02-2024,50,09:09:00.000",
        "AAA.FR,E,12-02-2024,n/a,09:09:00.000",
    ],
    "b 1+1%.csv": [
        "Last,Trading time,Note,Date,SecType,ID",
        '110,09:05:00.000,"a, ""b""",12-02-2024,E,AAA.FR',
        "80,09:00:00.000,,13-02-2024,E,AAA.FR",
    ],
    "headless.csv": ["AAA.FR,E,12-02-2024,1,09:00:00.000"],
    "other.txt": [
        "ID,SecType,Date,Last,Trading time",
        "AAA.FR,E,12-02-2024,1,09:00:00.000",
    ],
}


def write_folder(folder, contents):
    for name, lines in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\r\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


@pytest.fixture
def delivery(tmp_path):
    return write_folder(tmp_path / "in box", INPUT_FILES)


def test_lines_are_numbered_across_file_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "2000")
    contents = {
        "big.csv": [f"line é {n}" * (n % 3) for n in range(1500)],
        "day=1/big.csv": ["x", "", "y"],
    }
    lines = read_lines(spark, write_folder(tmp_path, contents), clock=lit(MARKET_OPEN))
    assert collect_sorted_rows(lines) == [
        (name, n, MARKET_OPEN, line)
        for name, file_lines in contents.items()
        for n, line in enumerate(file_lines, 1)
    ]


def test_csv_fields_are_unquoted_but_not_trimmed(spark):
    long_field = 'x,"' * 30_000
    cases = {
        "a, b,,": ["a", " b", "", ""],
        '"a,b","say ""hi""","",c': ["a,b", 'say "hi"', "", "c"],
        'a"b,"open,c': ['a"b', '"open', "c"],
        '"' + long_field.replace('"', '""') + '",z': [long_field, "z"],
    }
    parsed_df = make_df(spark, [(line,) for line in cases], "line string").select(
        "line", parse_csv_fields("line")
    )
    assert dict(parsed_df.collect()) == cases


def test_payload_distinguishes_empty_from_missing_fields_and_keeps_last_duplicate_column(
    spark,
):
    records = parse_csv_records(
        make_file_lines_df(spark, {"a.csv": [" ID,Last,Note,Last,Ccy\t", "A,1,,2"]})
    )
    assert json.loads(records.first().payload) == {
        "ID": "A",
        "Last": "2",
        "Note": "",
        "Ccy": None,
    }


def test_duplicate_file_detection_uses_line_order_and_ignores_line_numbers(spark):
    lines = make_file_lines_df(
        spark,
        {
            "a.csv": ["x", "y", "y"],
            "b.csv": ["x", "y", "y"],
            "c.csv": ["y", "x", "y"],
            "d.csv": ["x"],
        },
    )
    renumbered_df = lines.withColumn(
        "line_no",
        col("line_no") * when(col("file_name") == "b.csv", 2**22).otherwise(1),
    )
    assert collect_sorted_rows(
        audit_files(renumbered_df).dropna(subset="copy_of"), "file_name", "copy_of"
    ) == [("b.csv", "a.csv")]


def test_publish_preserves_file_order_reports_headerless_files_and_is_idempotent(
    spark, tmp_path, delivery
):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    for _ in range(2):
        headerless_files = files.publish_csv_files(
            spark, delivery, topic, f"{tmp_path}/reports"
        )
    messages = topic.read().orderBy("msg_offset").collect()
    source_lines = [
        (message.headers["file_name"], message.headers["line_no"])
        for message in messages
    ]
    assert source_lines == [
        ("a.csv", "3"),
        ("a.csv", "6"),
        ("a.csv", "7"),
        ("b 1+1%.csv", "2"),
        ("b 1+1%.csv", "3"),
    ]
    assert json.loads(messages[3].payload)["Note"] == 'a, "b"'
    assert collect_sorted_rows(headerless_files) == [("headless.csv",)]


def test_incremental_load_adds_only_new_files(spark, tmp_path, delivery):
    files.load_csv_ticks(spark, delivery, f"{tmp_path}/out")
    write_folder(tmp_path / "in box", {"c.csv": INPUT_FILES["a.csv"]})
    ticks = files.load_csv_ticks(spark, delivery, f"{tmp_path}/out")
    assert collect_sorted_rows(ticks.read().groupBy("file_name").count()) == [
        ("a.csv", 2),
        ("b 1+1%.csv", 2),
        ("c.csv", 2),
    ]
    assert {path.name for path in tmp_path.glob("out/ticks/commit=*/trade_date=*")} == {
        "trade_date=2024-02-12",
        "trade_date=2024-02-13",
    }
    quarantined_df = line_quarantine_table(spark, f"{tmp_path}/out/quarantine").read()
    assert collect_sorted_rows(quarantined_df) == [
        ("a.csv", 7, "bad_price"),
        ("c.csv", 7, "bad_price"),
    ]


def test_hidden_and_empty_files_are_read_or_reported(spark, tmp_path):
    hidden_files = ["_b.csv", ".c.csv", "_day/[d]*.csv", "{e}.csv"]
    contents = dict.fromkeys(hidden_files, INPUT_FILES["a.csv"]) | {
        "empty.csv": [],
        "_SUCCESS": [],
    }
    folder = write_folder(tmp_path / "in", contents)
    assert collect_sorted_rows(
        files.ingest_folder(spark, folder, f"{tmp_path}/out")
    ) == sorted(
        [("_SUCCESS", "not_csv", 0, 0, 0), ("empty.csv", "no_header", 0, 0, 0)]
        + [(name, "loaded", 7, 2, 1) for name in hidden_files]
    )
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    assert collect_sorted_rows(
        files.publish_csv_files(spark, folder, topic, f"{tmp_path}/reports")
    ) == [("empty.csv",)]
    assert topic.read().count() == 3 * len(hidden_files)

    (tmp_path / "in" / "_b.csv").unlink()
    with pytest.raises(RuntimeError, match="_b.csv"):
        files.ingest_folder(spark, folder, f"{tmp_path}/out")


def test_file_that_produced_no_rows_is_not_reprocessed(spark, tmp_path):
    header, valid_line, invalid_line = (INPUT_FILES["a.csv"][i] for i in (1, 2, 6))
    initial_files = {
        "good.csv": [header, valid_line],
        "bad.csv": [header, invalid_line],
        "empty.csv": [],
    }
    for contents in initial_files, dict.fromkeys(
        initial_files, [header, valid_line, invalid_line]
    ):
        ticks = files.load_csv_ticks(
            spark, write_folder(tmp_path / "in", contents), f"{tmp_path}/out"
        )
    assert collect_sorted_rows(ticks.read(), "file_name") == [("good.csv",)]
    assert collect_sorted_rows(
        line_quarantine_table(spark, f"{tmp_path}/out/quarantine").read(), "file_name"
    ) == [("bad.csv",)]


def test_interrupted_load_is_completed_before_ingesting_new_files(
    spark, tmp_path, monkeypatch
):
    original_append = Table.append

    def fail_on_quarantine_append(table, *args):
        if table.folder.path.endswith("quarantine"):
            raise OSError("made-up crash")
        original_append(table, *args)

    initial_files = {"a.csv": INPUT_FILES["a.csv"]}
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Table, "append", fail_on_quarantine_append)
        files.load_csv_ticks(
            spark, make_file_lines_df(spark, initial_files), str(tmp_path)
        )
    ticks = files.load_csv_ticks(
        spark,
        make_file_lines_df(spark, initial_files | {"c.csv": INPUT_FILES["a.csv"]}),
        str(tmp_path),
    )
    assert ticks.read().count() == 4
    manifest = files.manifest_table(spark, str(tmp_path)).read()
    assert collect_sorted_rows(manifest) == [
        ("a.csv", "loaded", 7, 2, 1),
        ("c.csv", "loaded", 7, 2, 1),
    ]


def test_read_lines_returns_no_rows_for_empty_folder(spark, tmp_path):
    assert read_lines(spark, str(tmp_path)).collect() == []


def test_csv_job_writes_advice_and_chart_points_and_overwrites_on_rerun(
    spark, tmp_path, delivery
):
    for _ in range(2):
        outputs = files.advise_from_csv_files(
            spark, delivery, f"{tmp_path}/out", "AAA.FR"
        )
    advice = collect_sorted_rows(outputs.advice.read(), "window_start", "advice")
    assert advice == [("2024-02-12 09:05:00", "Buy"), ("2024-02-13 09:00:00", "Sell")]
    assert collect_sorted_rows(outputs.ticker_points.read(), "last_price") == [
        (50.0,),
        (80.0,),
        (100.0,),
        (110.0,),
    ]
    assert collect_sorted_rows(outputs.quarantine.read()) == [("a.csv", 7, "bad_price")]


def test_positional_parser_reports_rejection_reasons(spark):
    def make_line(instrument="AAA.FR", price="1.5", num_fields=28):
        return ",".join([instrument, *[""] * 21, price, *[""] * 9][:num_fields])

    expected_reasons = {
        make_line(" AAA.FR\t"): None,
        make_line("AAA.", num_fields=32): None,
        "#" + make_line(): "comment",
        " \t": "blank",
        make_line(num_fields=27): "short_line",
        make_line("AAA"): "bad_id",
        make_line("A.B.FR"): "bad_id",
        make_line(price=" "): "missing_price",
        make_line(price='"1.5"'): "bad_price",
    }
    parsed_df = parse_positional_lines(
        make_file_lines_df(spark, {"any.dat": list(expected_reasons)})
    )
    assert dict(parsed_df.select("line_text", "reason").collect()) == expected_reasons


def test_breakout_job_reads_any_file_with_configured_field_positions(spark, tmp_path):
    folder = write_folder(
        tmp_path / "in", {"a.dat": ["7,AAA.FR", "oops"], "b": ["9,AAA.NL", "3,BBB.NL"]}
    )
    windows = Table(spark, f"{tmp_path}/windows", files.breakout_schema())
    quarantine = line_quarantine_table(spark, f"{tmp_path}/dropped")
    files.report_file_breakouts(
        spark,
        folder,
        windows=windows,
        dropped=quarantine,
        positions=Positions(1, 0, 0, 0, 0, 0, 0),
    )
    assert collect_sorted_rows(
        windows.read(), "symbol", "ema_38", "breakout_timestamp"
    ) == [("AAA", 7.0, None), ("BBB", 3.0, None)]
    assert collect_sorted_rows(quarantine.read()) == [("a.dat", 2, "short_line")]
