"""Generate a small dataset of edge cases that still conform to the table schemas.

All data is synthetic, including the deliberately corrupted messages and lines. Timestamps are coarse-grained and prices
come from a small set of values, so ties and events exactly on window boundaries or deadlines occur frequently.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tapeline import schemas
from tapeline.plans.market_names import CHARTED_SYMBOL, MAIN_INDEX
from tests.support import make_arrow_table, payload

NAN, INF = float("nan"), float("inf")
SYMBOLS = (
    [CHARTED_SYMBOL] * 6
    + [MAIN_INDEX] * 2
    + [
        "ZQVRA.NL",
        "AAA.FR",
        "AAA.ETR",
        "FLAT.NL",
        "ÖÉΣ.NL",
        "\U0001d400.NL",
    ]
)
EDGE_CASE_SYMBOLS = [
    None,
    "",
    " ",
    "zqvra.fr",
    "AAA.FR ",
    "AAA",
    "AAA.",
    ".FR",
    "A.B.FR",
    "X.all",
    'Q"\\.FR',
    "L" * 300 + ".FR",
]
EDGE_CASE_PRICES = [None, NAN, INF, -INF, 0.0, -0.0, -1.5, 1e39, 1000.0]
PRICE_TEXTS = [
    "",
    " ",
    "0",
    "-0",
    "-1.5",
    ".5",
    "5.",
    " 1.5 ",
    "\t2",
    "1e2",
    "+10.50",
    "1,5",
    "1.5d",
    "1_0",
    "nan",
    "1e999",
    "٣",
]
TIME_TEXTS = [
    "",
    " ",
    "9:0:1.5",
    " 09:00:01.123456 ",
    "09:00:01",
    "09:00:01.1234567",
    "24:00:00.000",
    "09:00:60.000",
]
DATE_TEXTS = ["", " ", "31-02-2024", "1-2-2024", "26-02-24", "2024-02-26", "31-12-1969"]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[1]",
    "7",
    '"text"',
    "{}",
    "{'ID': 'AAA.FR'}",
    '{"ID": "AAA.FR", "La',
]

ARCHIVE_DAYS = [datetime(2024, 2, day) for day in (12, 13, 14, 16, 19, 20)]
LIVE_DAYS = [datetime(2024, 2, day) for day in (20, 26, 27)]


def write_edge_case_tables(output_dir, seed=0):
    rng = random.Random(seed)
    write_tables(
        output_dir,
        ticks=_generate_ticks(rng),
        tick_messages=_generate_tick_messages(rng),
        tick_file_lines=_generate_file_lines(rng),
        advisory_messages=_generate_advisories(rng),
        ticker_docs=_documents(rng),
        instrument_records=_generate_instruments(rng),
        ema_states=_generate_states(rng),
        watchlist_changes=_generate_changes(rng),
    )


def write_tables(output_dir, **rows_by_table):
    """Write all input tables as Parquet with timezone-naive timestamps. Omitted tables are written empty."""
    for name, schema in schemas.TABLE_SCHEMAS.items():
        table = make_arrow_table(rows_by_table.get(name, []), schema)
        naive_fields = [
            (
                field.with_type(pa.timestamp("us"))
                if pa.types.is_timestamp(field.type)
                else field
            )
            for field in table.schema
        ]
        pq.write_table(
            table.cast(pa.schema(naive_fields)), f"{output_dir}/{name}.parquet"
        )


def _maybe_inject_edge_case(rng, probability, edge_cases, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_symbol(rng):
    return _maybe_inject_edge_case(rng, 0.1, EDGE_CASE_SYMBOLS, rng.choice(SYMBOLS))


def _generate_timestamps(rng, days, count):
    """Return sorted timestamps clustered in a few bursts per day, one of which spans midnight."""
    burst_offsets = [timedelta(hours=hours) for hours in (9, 9.75, 11, 14, 23.9)]
    return sorted(
        rng.choice(days)
        + rng.choice(burst_offsets)
        + timedelta(seconds=10 * rng.randrange(91))
        for _ in range(count)
    )


def _apply_random_lag(rng, time, probability):
    return time - timedelta(
        seconds=_maybe_inject_edge_case(
            rng, probability, [1e-6, 0.001, 10, 60, 300, 1800, 2400, 90000, -20], 0
        )
    )


def _generate_ids(rng, count):
    """Return increasing IDs with gaps of varying size, starting negative and able to grow well beyond 2**53."""
    ids = [-(2**45)]
    while len(ids) < count:
        ids.append(
            ids[-1] + _maybe_inject_edge_case(rng, 0.1, [2**22, 2**30, 2**44, 2**50], 1)
        )
    return ids


def _random_price(rng, symbol):
    return 0.03 if symbol == "FLAT.NL" else 10 + rng.randrange(-4, 5) / 4


def _generate_feed_timestamp(rng, time):
    return _maybe_inject_edge_case(
        rng,
        0.1,
        ["", "soon", "12-2-2024  9:0:0.0 ", "12-02-2024 09:00:00"],
        f"{time:%d-%m-%Y %H:%M:%S}.000",
    )


def _generate_ticks(rng):
    rows = []
    for seq, time in zip(
        _generate_ids(rng, 2500), _generate_timestamps(rng, ARCHIVE_DAYS, 2500)
    ):
        symbol = _random_symbol(rng)
        sec_type = _maybe_inject_edge_case(rng, 0.2, [None, "", "I", "e"], "E")
        event_time = _maybe_inject_edge_case(
            rng,
            0.02,
            [None, datetime(1969, 12, 31, 23, 58, 1)],
            _apply_random_lag(rng, time, 0.2),
        )
        price = _maybe_inject_edge_case(
            rng,
            0.04 * (symbol != "FLAT.NL"),
            EDGE_CASE_PRICES,
            _random_price(rng, symbol),
        )
        if rows and rng.random() < 0.08:
            _, symbol, sec_type, event_time, _, price = rng.choice(rows[-400:])
        rows.append(
            (
                seq,
                symbol,
                sec_type,
                event_time,
                _apply_random_lag(rng, time, 0.1),
                price,
            )
        )
    return rng.sample(rows, len(rows))


def _generate_tick_record(rng, time):
    edge_cases_by_field = {
        "SecType": ["", " ", "I", None],
        "Last": PRICE_TEXTS,
        "Trading time": TIME_TEXTS,
        "Trading date": DATE_TEXTS,
        "Remark": ['a, "b"', "\\", "é"],
    }
    overrides = {
        key: rng.choice(values)
        for key, values in edge_cases_by_field.items()
        if rng.random() < 0.1
    }
    symbol = _random_symbol(rng)
    return json.loads(
        payload(
            symbol,
            _apply_random_lag(rng, time, 0.2),
            str(_random_price(rng, symbol)),
            overrides,
        )
    )


def _serialize_with_corruption(rng, message):
    """Serialize to JSON, randomly dropping or uppercasing a key, changing a value's type or corrupting the payload."""
    key = rng.choice(list(message))
    other_fields = {name: value for name, value in message.items() if name != key}
    variants = [
        other_fields,
        {**other_fields, key.upper(): message[key]},
        *({**other_fields, key: value} for value in (None, 7, 1.5, True, [1])),
    ]
    text = json.dumps(
        _maybe_inject_edge_case(rng, 0.15, variants, message),
        ensure_ascii=rng.random() < 0.5,
    )
    return _maybe_inject_edge_case(
        rng,
        0.06,
        [
            *MALFORMED_PAYLOADS,
            f"[{text}]",
            f"{text} x",
            text + text,
            f"{text}]",
            f" {text}\n",
        ],
        text,
    )


def _generate_topic_rows(rng, timestamps, make_message):
    rows = []
    for offset, time in zip(_generate_ids(rng, len(timestamps)), timestamps):
        text = (
            rng.choice(rows)[2]
            if rows and rng.random() < 0.08
            else _serialize_with_corruption(rng, make_message(time))
        )
        rows.append((offset, _apply_random_lag(rng, time, 0.1), text))
    return rng.sample(rows, len(rows))


def _generate_tick_messages(rng):
    return _generate_topic_rows(
        rng,
        _generate_timestamps(rng, LIVE_DAYS, 1200),
        lambda time: _generate_tick_record(rng, time),
    )


def _generate_advisories(rng):
    def make_advisory(time):
        window_start = time.replace(minute=time.minute // 5 * 5, second=0)
        return {
            "symbol": _random_symbol(rng),
            "window_start": _maybe_inject_edge_case(
                rng,
                0.05,
                ["soon", "2024-2-12 9:00:00", "2024-02-30 09:00:00"],
                str(window_start),
            ),
            "window_end": str(window_start + timedelta(minutes=5)),
            "ema_38": _maybe_inject_edge_case(
                rng, 0.1, ["1.5", "NaN", 1e-7], rng.random()
            ),
            "ema_100": rng.random() * 1e6,
            "advice": _maybe_inject_edge_case(
                rng, 0.1, ["", "buy"], rng.choice(["Buy", "Sell"])
            ),
            "advice_timestamp": rng.choice([-1, 1707745511151]),
        }

    return _generate_topic_rows(
        rng, _generate_timestamps(rng, ARCHIVE_DAYS, 700), make_advisory
    )


def _generate_file_lines(rng):
    wide_columns = [
        "ID",
        "SecType",
        "Date",
        "Time",
        *(f"Aux {n}" for n in range(4, 30)),
    ]
    wide_columns[12], wide_columns[22], wide_columns[23], wide_columns[27] = (
        "Remark",
        "Last",
        "Trading time",
        "Trading date",
    )
    reordered_columns = [
        "Last",
        "Trading time",
        "Remark",
        "Date",
        "SecType",
        "Last",
        "ID",
    ]

    def format_csv_field(value):
        text = value or ""
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or '"' in text or rng.random() < 0.02
            else text
        )

    def generate_data_lines(columns):
        for time in _generate_timestamps(rng, LIVE_DAYS, 200):
            record = _generate_tick_record(rng, time)
            fields = [format_csv_field(record.get(name)) for name in columns]
            line = ",".join(fields)
            yield time, _maybe_inject_edge_case(
                rng,
                0.1,
                [
                    "",
                    "  ",
                    f"#{line}",
                    f"{line},x",
                    ",".join(fields[:-3]),
                    ",".join(columns),
                ],
                line,
            )

    def generate_csv(*header_lines, columns):
        return [
            *((LIVE_DAYS[0], line) for line in header_lines),
            *generate_data_lines(columns),
        ]

    files = {
        "a.csv": generate_csv(
            "# one row per ID",
            "IDs,follow",
            ",".join(wide_columns) + " ",
            columns=wide_columns,
        ),
        "b c+.csv": generate_csv(
            "\t" + ",".join(reordered_columns), columns=reordered_columns
        ),
        "headless.csv": [
            row
            for row in generate_data_lines(wide_columns)
            if not row[1].startswith("ID")
        ],
        "upper.CSV": generate_csv(",".join(wide_columns), columns=wide_columns),
        "only_header.csv": [(LIVE_DAYS[0], "ID")],
    }
    files["a_again.csv"] = files["z.txt"] = files["a.csv"]
    files["a_swapped.csv"] = [*files["a.csv"][:-2], *files["a.csv"][:-3:-1]]
    return [
        (name, n, time, line)
        for name, lines in files.items()
        for n, (time, line) in enumerate(lines, 1)
    ]


def _documents(rng):
    timestamps = _generate_timestamps(rng, ARCHIVE_DAYS + LIVE_DAYS, 1500)
    points = {
        (
            (_random_symbol(rng) or "old.fr").lower(),
            _generate_feed_timestamp(rng, time),
            _maybe_inject_edge_case(
                rng, 0.03, [INF, 0.0, -1.5], _random_price(rng, "")
            ),
        ): time
        for time in timestamps
    }
    return [(*point, time) for point, time in points.items()] + [
        ("gone.fr", "junk", 1.0, ARCHIVE_DAYS[0])
    ]


def _generate_instruments(rng):
    rows = [
        (
            _random_symbol(rng),
            rng.choice(["E", "E", "E", "I", "e", "", None]),
            _maybe_inject_edge_case(
                rng, 0.03, [None], _generate_feed_timestamp(rng, time)
            ),
        )
        for time in _generate_timestamps(rng, ARCHIVE_DAYS, 400)
    ]
    return rows + rows[::10]


def _generate_states(rng):
    def generate_ema():
        return _maybe_inject_edge_case(
            rng, 0.2, [None, NAN, INF], rng.choice([9.9, 10.0, 10.1])
        )

    window_ends = [
        None,
        *(
            ARCHIVE_DAYS[0] + timedelta(hours=hours)
            for hours in (-5, 9.25, 9.25, 9.8, 11)
        ),
    ]
    rows = [
        (
            save_id,
            rng.choice(SYMBOLS[:-2]),
            rng.choice(window_ends),
            generate_ema(),
            generate_ema(),
        )
        for save_id in range(40)
    ]
    return [*rows, (40, "IDLE.FR", ARCHIVE_DAYS[0], 1.0, 2.0)]


def _generate_changes(rng):
    timestamps = _generate_timestamps(rng, ARCHIVE_DAYS, 150) * 2
    rng.shuffle(timestamps)
    return [
        (n, _random_symbol(rng), rng.choice([True, True, False, None]), time)
        for n, time in zip(_generate_ids(rng, 300), timestamps)
    ]
