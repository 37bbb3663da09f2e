"""Generate small versions of the retail tables with a high proportion of edge-case values.

All data is synthetic, including the malformed strings and the secrets.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT, _TIME = pa.string(), pa.timestamp("us")

# The last two sort differently by code point and by UTF-16 code unit.
_EDGE_CASE_CODES = [
    None,
    "",
    " 314",
    "0314",
    "３１４",
    "s101",
    "x" * 2000,
    "\uffee",
    "\U0001f9fa",
]
_EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        "N/A",
        "NaN",
        "12,50",
        "1.234",
        "1e3",
        " 1",
        "1\n",
        "+1",
        ".5",
        "5.",
        "１２",
    ),
    *("2.0", "0", "-0", "007", "999999999", "-999999999", "1234567890"),
]
_DAYS = [
    "20221128",
    "20230101",
    "20230214",
    "20230307",
    "20230312",
    "20230314",
    "20230321",
]
_EDGE_CASE_DAYS = [
    *(
        None,
        "",
        " ",
        "null",
        "N/A",
        "n/a",
        "..",
        "_x",
        "a=b",
        "%41",
        "it's",
        "${x}",
        "a\\b",
        "{*}",
    ),
    *(
        "2023031",
        "20230307 ",
        "20230305\n",
        "2023-03-07",
        "２０２３０３０７",
        "20230230",
        "19000229",
    ),
    *("00000101", "00010101", "15821010", "20240229", "99991231"),
]
# Exactly at and just after a scheduled run, with and without DST, and on either side of midnight.
_ARRIVAL_TIMES = [
    datetime(2023, 2, 28, 23, 59, 59, 999_999),
    datetime(2023, 3, 7, 10, 0, 20),
    datetime(2023, 3, 7, 10, 0, 20, 1),
    datetime(2023, 3, 13, 23, 59, 59, 999_999),
    datetime(2023, 3, 14),
    datetime(2023, 4, 4, 11, 0, 20),
    datetime(2023, 4, 4, 11, 0, 21),
]
_LABELS = ["hot"] * 5 + [
    "a",
    "A",
    "a ",
    "",
    "caf\u00e9",
    "cafe\u0301",
    "tab\there",
    "z" * 3000,
]
_EDGE_CASE_MEASURES = [None, 0.0, -0.0, math.nan, math.inf, -math.inf, 5e-324]
_LOAD_DAYS = [date(2022, 12, 6), date(2022, 12, 13), date(2022, 12, 14)] + [
    date(2023, 3, day) for day in (1, 2, 7, 14, 15, 28)
]

PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "true",
        "[]",
        "{}",
        "[",
        '"open',
        '["a\\1]',
    ),
    '[1.5, "a", "2023-03-14"]',
    ' [\n1.5,\t"a", "2023-03-14"]\r\n',
    '{"dt": "2023-03-14", "other": {"bar": 1}, "foo": "a", "bar": 1.5}',
    '{"bar": 1, "bar": 2.5, "foo": "a", "dt": "2023-03-14"}',
    '{"bar": 2.5, "foo": "a", "foo": null, "dt": "2023-03-14"}',
    '{"b\\u0061r": 2.5, "foo": "a", "dt": "2023-03-14"}',
    '{"BAR": 2.5, "foo": "a", "dt": "2023-03-14"}',
    '{"foo": "a", "dt": "2023-03-14"}',
    '{"bar": 2.5, "foo": "a", "dt": "2023-03-14", 1: 2}',
    '{"bar": 2.5, "foo": "a", "dt": "2023-03-14", 12 : 2}',
    '{bar: 2.5, "foo": "a", "dt": "2023-03-14"}',
    *(
        f'[1.5, "a", "2023-03-14"{suffix}'
        for suffix in ("", ",]", ", 4]", "] x", "]]", "] []", "], 1")
    ),
    '[1.5, "a", "2023-03-14"],"end"]',
    '[1.5, "a" /* note */, "2023-03-14"]',
    '\ufeff[1.5, "a", "2023-03-14"]',
    *(
        f'[{bar}, "a", "2023-03-14"]'
        for bar in (
            *(
                "null",
                "7",
                "7.0",
                "-0.0",
                "7e0",
                "7E+2",
                "1e999",
                "0.1234567890123456789012345",
            ),
            *('"7.0"', '"null"', "true", "[7.0]", "07.0", "7.", ".5", "+7.0", "-"),
            *("NaN", "Infinity"),
        )
    ),
    *(
        f'[1.5, {foo}, "2023-03-14"]'
        for foo in (
            *(
                "null",
                "7",
                "-0",
                "1" * 50,
                "7.0",
                "false",
                "True",
                "{}",
                '["a"]',
                "'a'",
                '""',
            ),
            *(
                '" a "',
                '"null"',
                '":7:"',
                '"[1]"',
                '"a\\"b\\\\"',
                '"\\ud83e\\uddfa"',
                '"$1"',
            ),
            *('"a\tb"', '"a\\tb"', '"\\x"', '"\u2028"', json.dumps('\\"' * 20_000)),
        )
    ),
    *(
        f'[1.5, "a", {day}]'
        for day in (
            *(
                "null",
                "20230314",
                '"2023-3-14"',
                '"2023-02-30"',
                '"2023-03-14 "',
                '"0000-01-01"',
            ),
            *('"0001-01-01"', '"1582-10-10"', '"2024-02-29"', '"2023-03-14\\n"'),
        )
    ),
    '[7, null, "never"]',
]
SETTINGS = [
    *(None, "", '{"database": "cut_of', '[{"database": "in_a_list"}]', '"database"'),
    '{"database": "odd_a", "input": {"database": "ODD_A", "deeper": {"database": "007"}}}',
    '{"database": "odd_first", "database": "odd_a", "Database": "wrong_case"}',
    '{"x": {"database": "overridden"}, "x": 1, "list": [{"database": "in_a_list"}]}',
    '{"database": {"database": "odd_inner"}, "y": {"database": 42}, "z": {"database": null}}',
    '{"text": "{\\"database\\": \\"in_a_text\\"}", "database": "x`; DROP DATABASE default; --"}',
    '{"database": "", "a": {"database": "A\u00d1O"}, "b": {"database": "odd_b\\n"}}',
    '{"database": "trailing"} x',
    json.dumps({"database": "x" * 129, "a": {"database": "select"}}),
    '{"a": ' * 12 + '{"database": "odd_deep"}' + "}" * 12,
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write all tables to a directory as Parquet. Output is deterministic for a given seed."""
    rng = Random(seed)
    history = _generate_measures(rng)
    tables = {
        "store_transactions": _generate_transactions(rng),
        "launches": _generate_launches(rng),
        "batch_rows": _generate_batch_rows(rng),
        "measure_history": _table(history, bar=pa.float64(), foo=_TEXT, dt=pa.date32()),
        "measure_rebuild": _table(
            _generate_rebuilt_history(history),
            bar=pa.float64(),
            foo=_TEXT,
            dt=pa.date32(),
        ),
        "raw_records": _table(
            list(enumerate(PAYLOADS)), record_id=pa.int64(), payload=_TEXT
        ),
        "experiments": _generate_experiments(),
        "run_records": _generate_run_records(rng),
        "job_configs": _generate_job_configs(),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _table(rows: list[tuple], /, **types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )


def _sample_value(
    rng: Random, typical_values: list, edge_cases: list, edge_case_rate: float = 0.1
):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _generate_transactions(rng: Random) -> pa.Table:
    rows = [
        (
            rng.randrange(300),
            _sample_value(rng, ["307", "307", "314", "300", "301"], _EDGE_CASE_CODES),
            _sample_value(rng, ["S101", "S101", "S102", "S103"], _EDGE_CASE_CODES),
            _sample_value(
                rng, ["17.92", "36", "3.3", "1.10", "8.05", "-5.5"], _EDGE_CASE_NUMBERS
            ),
            _sample_value(rng, ["1", "2", "3", "12", "-2"], _EDGE_CASE_NUMBERS),
            day,
            rng.choice(_ARRIVAL_TIMES),
        )
        for day in _DAYS * 70 + _EDGE_CASE_DAYS * 2
    ]
    string_columns = dict.fromkeys(["sku", "store", "sales", "units", "date"], _TEXT)
    return _table(
        rows + rows[::9], line_id=pa.int64(), **string_columns, received_at=_TIME
    )


def _generate_launches(rng: Random) -> pa.Table:
    edge_case_dates = [
        "",
        "20230314",
        "2023-02-30",
        "2023-03-14 ",
        "23-3-7",
        "0000-1-1",
        "2023-3-7\n",
    ]
    rows = [
        (
            launch_id,
            _sample_value(
                rng, ["dev", "staging", "prod"], [None, "", "PROD", " dev", "qa"], 0.15
            ),
            _sample_value(
                rng, [None, "2023-03-07", "2023-3-7", "0001-1-1"], edge_case_dates, 0.2
            ),
            rng.choice(_ARRIVAL_TIMES[1:5]),
            rng.choice([None, "parent"]),
        )
        for launch_id in range(60)
    ]
    return _table(
        rows,
        launch_id=pa.int64(),
        env=_TEXT,
        execution_date=_TEXT,
        requested_at=_TIME,
        parent_run_id=_TEXT,
    )


def _generate_batch_rows(rng: Random) -> pa.Table:
    details = [None] + [
        {"channel": channel, "codes": codes}
        for channel in (None, "", "web")
        for codes in (None, [], ["b", None, "a"])
    ]
    rows = [
        (
            rng.randrange(5, 65),
            _sample_value(rng, [*_LABELS, "new"], [None], 0.04),
            _sample_value(
                rng, _LOAD_DAYS[3:], [None, date(1, 1, 1), date(2023, 3, 10)]
            ),
            _sample_value(rng, [rng.randrange(-500, 5000) / 8], _EDGE_CASE_MEASURES),
            rng.choice([None, 0.1, 2.5, 1e30]),
            rng.choice([None, -3, 7, 2**62]),
            rng.choice([None, "", "line\nbreak"]),
            rng.choice(details),
        )
        for _ in range(200)
    ]
    return _table(
        rows + rows[::11],
        launch_id=pa.int64(),
        foo=_TEXT,
        dt=pa.date32(),
        bar=pa.float64(),
        weight=pa.float32(),
        units=pa.int64(),
        note=_TEXT,
        detail=pa.struct({"channel": _TEXT, "codes": pa.list_(_TEXT)}),
    )


def _generate_measures(rng: Random) -> list[tuple]:
    """Generate measure rows, including edge-case values on alternate dates."""
    return [
        (
            _sample_value(
                rng, [rng.randrange(-3, 9) / 4], _EDGE_CASE_MEASURES, 0.4 * (index % 2)
            ),
            rng.choice(_LABELS),
            day,
        )
        for index, day in enumerate(_LOAD_DAYS)
        for _ in range(30)
    ]


def _generate_rebuilt_history(history: list[tuple]) -> list[tuple]:
    """Apply a different transform to each date partition. Two of them preserve equality."""

    def scale_by(factor: float):
        return lambda rows: [(bar and bar * factor, foo, day) for bar, foo, day in rows]

    transforms = [
        lambda rows: rows[::-1],
        lambda rows: [(-bar if bar == 0 else bar, foo, day) for bar, foo, day in rows],
        scale_by(1 + 1e-7),
        scale_by(1.001),
        lambda rows: rows[6:],
        lambda rows: [(bar, foo.upper(), day) for bar, foo, day in rows],
        lambda rows: rows + rows[:7],
        lambda rows: [(bar, foo, day + timedelta(1)) for bar, foo, day in rows],
        lambda rows: [(None, foo, day) for _, foo, day in rows[:4]] + rows[4:],
    ]
    return [
        row
        for day, transform in zip(_LOAD_DAYS, transforms, strict=True)
        for row in transform([row for row in history if row[2] == day])
    ]


def _generate_experiments() -> pa.Table:
    names = [
        "/jobs/retail/prod_retail",
        "/jobs/retail/PROD_retail",
        "/jobs/retail/dev_retail ",
        "",
    ]
    rows = [(experiment_id, name, None) for experiment_id, name in enumerate(names)]
    return _table(rows, experiment_id=pa.int64(), name=_TEXT, created_at=_TIME)


def _generate_run_records(rng: Random) -> pa.Table:
    def sample_map_entries(**choices: list) -> list[tuple] | None:
        entries = [(name, rng.choice(values)) for name, values in choices.items()]
        rng.shuffle(entries)
        return _sample_value(rng, [entries, entries[1:]], [None, []])

    urls = [
        "a://u:p@h b://v:q:r@h",
        "a://u:@h",
        "a://u:p q@h",
        "a://u:***@h",
        "a://h/u:p@",
    ]
    means = [1.0, 1.5, 2.0, -1.0, 40.0, *_EDGE_CASE_MEASURES[:-1]]
    rows = [
        (
            f"{rng.getrandbits(128):032x}",
            rng.choice([0, 0, 0, 1, 2, 99]),
            rng.choice(["LoadTask", "LoadTask", "TrainTask", "", None]),
            rng.choice(_ARRIVAL_TIMES),
            sample_map_entries(
                max_iter=["100"], tol=["0.0001", None], learning_rate=["0.1", "0.10"]
            ),
            sample_map_entries(
                execution_date=[
                    "2023-03-14",
                    "2023-03-07",
                    "2023-04-18",
                    "2023-3-7",
                    "",
                    None,
                ],
                parent_run_id=["p1", "p1", "P1", "", None, f"p{rng.randrange(99)}"],
                API_Token=["made-up", "***", None],
                url=urls,
            ),
            sample_map_entries(avg_bar=means, loss=[0.5, 0.25, math.nan]),
        )
        for _ in range(300)
    ]
    return _table(
        rows,
        run_id=_TEXT,
        experiment_id=pa.int64(),
        run_name=_TEXT,
        recorded_at=_TIME,
        params=pa.map_(_TEXT, _TEXT),
        tags=pa.map_(_TEXT, _TEXT),
        metrics=pa.map_(_TEXT, pa.float64()),
    )


def _generate_job_configs() -> pa.Table:
    sku_filters = [
        None,
        [],
        [None],
        ["307", "307", None],
        ["314", "", " 314", "unknown"],
    ]
    store_filters = [None, [], ["S101", "S101"], ["s101", "S102", None]]
    filters = [(skus, stores) for skus in sku_filters for stores in store_filters] + [
        (None, None)
    ]
    rows = [
        (config_id, "dev", skus, stores, SETTINGS[config_id % len(SETTINGS)])
        for config_id, (skus, stores) in enumerate(filters)
    ]
    return _table(
        rows,
        config_id=pa.int64(),
        env=_TEXT,
        sku_filter=pa.list_(_TEXT),
        store_filter=pa.list_(_TEXT),
        settings=_TEXT,
    )
