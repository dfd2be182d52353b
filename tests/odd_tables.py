"""Small synthetic versions of all input tables, covering edge cases and malformed data."""

import json
import math
import random
from datetime import datetime, timedelta

from loadlens.sources.inputs import INPUT_SCHEMAS, input_path
from tests.rows import hour, page_body, raw_row, source_record, response_rows, table

RECENT_START = datetime(2025, 3, 1)
BAD_VALUES = [
    None,
    "",
    " ",
    "n/a",
    "0",
    "-0.0",
    "-7",
    "NaN",
    "Infinity",
    "-Infinity",
    "1,234",
    "12d",
    "0x1p3",
]
EDGE_CASE_NUMBERS = ["1e9", "0.001", " 95 ", "+1.01e2", "99.", ".5e3", "1e999"]
BAD_PERIODS = [
    None,
    "",
    "2024-01-01T24",
    "2023-02-29T05",
    "2024-01-01 05",
    "2024-1-01T05",
    "2024-01-01T05:00",
]
BAD_PERIODS += [
    "0000-01-01T00",
    "2024-13-01T00",
    "2100-02-29T00",
    "2024-01-01t05",
    " 2024-01-01T05",
]


def _generate_hours(rng):
    """Sample hours from 40 consecutive recent days, two days at a DST change and scattered days over five years."""
    days = [RECENT_START + timedelta(days=n) for n in range(40)] + [
        datetime(2024, 11, 3),
        datetime(2024, 11, 4),
    ]
    days += [
        datetime(year, month, 10)
        for year in range(2020, 2025)
        for month in (3, 4, 7, 12)
    ]
    days += [datetime(2024, 2, 29), datetime(2024, 12, 31)]
    return [hour(n, start) for start in days for n in range(24) if rng.random() > 0.03]


def raw_demand():
    rng = random.Random(7)
    rows = []
    base_loads = {
        "TOTAL": 9000,
        "ALD-1": 100,
        "ALD-2": 700,
        "ALD-3-X": 40,
        "DRU-1": 300,
        "ZED": 50,
    }
    for code, base_load in base_loads.items():
        trend = rng.uniform(-0.03, 0.06)
        for hour_utc in _generate_hours(rng):
            weather_effect = 0.1 * math.sin(
                hour_utc.toordinal() * 1.3
            ) + 0.2 * math.sin(hour_utc.hour / 3.8 + base_load)
            value = round(
                base_load
                * (1 + trend * (hour_utc.year - 2020))
                * (1 + weather_effect + rng.gauss(0, 0.02)),
                1,
            )
            name = (
                {"ALD-2": 'Néw, "Line"', "TOTAL": None}.get(code)
                if hour_utc > hour(200, RECENT_START)
                else "Old"
            )
            loaded_at = hour_utc + timedelta(days=2, minutes=17)
            file = f"landing/{loaded_at:%Y-%m}/demand_{code}.json"
            common_fields = {
                "name": name if code in ("ALD-2", "TOTAL") else code,
                "file": file,
            }
            rows.append(raw_row(code, hour_utc, value, load=loaded_at, **common_fields))
            if (random_draw := rng.random()) < 0.06:
                revised_at = loaded_at + timedelta(days=rng.choice([0, 0, 1, 400, -5]))
                revision = rng.choice(
                    [*BAD_VALUES, *EDGE_CASE_NUMBERS, value, value + 1, value * 2.5]
                )
                rows.append(
                    raw_row(code, hour_utc, revision, load=revised_at, **common_fields)
                )
            elif random_draw < 0.07:
                rows.append(
                    raw_row(
                        code,
                        hour_utc,
                        value * 1000,
                        units="kWh",
                        load=hour(1, loaded_at),
                        **common_fields,
                    )
                )
            if code.startswith("ALD") and hour_utc >= RECENT_START:
                forecast = (
                    rng.choice(BAD_VALUES)
                    if random_draw > 0.95
                    else round(value * rng.gauss(1, 0.03), 1)
                )
                rows.append(
                    raw_row(
                        code,
                        hour_utc,
                        forecast,
                        kind="DF",
                        load=hour_utc - timedelta(hours=20.5),
                    )
                )

    rows += [
        raw_row("FLAT-1", hour(n, RECENT_START), rng.choice(["100", "1e2"]))
        for n in range(24 * 33)
    ]
    rows += [
        raw_row("NIL-1", hour(n, RECENT_START), value)
        for n, value in enumerate(BAD_VALUES[:7])
    ]
    rows += [
        raw_row("NAN-1", hour(n, RECENT_START), value)
        for n, value in enumerate(["NaN", "5", "NaN"])
    ]
    rows += [
        raw_row(code, datetime(1969, 12, 31, 23), 5, name=None)
        for code in ("", "ald-1", "ALD-1 ", "é-1")
    ]
    rows += [
        raw_row(code, hour(n, RECENT_START), 1, load=30)
        for code in ("ALD-1", "ALD-2")
        for n in range(50, 58)
    ]
    rows += [
        raw_row("OLD-1", text, 1e300)
        for text in ("0001-01-05T00", "1582-10-10T12", "1899-12-31T23")
    ]
    rows += [raw_row("FAR-1", "9999-12-30T23", 0), raw_row("FAR-1", 0, 1e-300)]
    rows += [raw_row("ALD-1", text, 100) for text in BAD_PERIODS]
    rows += [raw_row("ALD-1", 0, 100, kind=kind) for kind in (None, "d", "D ")]
    for rescued in [
        '{"note":null,"Note":1,"note":2}',
        "",
        "[1]",
        "{}",
        '{"cut":',
        '{"a":1} trailing',
    ] * 4:
        rows.append(
            raw_row(
                None,
                rng.choice([None, 3]),
                None,
                rescued=rescued,
                file=rng.choice(["a", "/b"]),
            )
        )
    return rows


def fetch_manifests():
    entries = {
        "TOTAL": {"rows": 3, "api_total": 4},
        "ALD-1": {"rows": "7", "api_total": 7.0},
        "NEVER-1": {"rows": 0, "api_total": 0, "first_period": None},
        "NULL-1": None,
        "NUMBER-1": 5,
        "LIST-1": [{"rows": 1}],
    }
    return [
        (
            "landing/2025-03",
            json.dumps({"total_rows": "many", "regions": entries}, indent=2),
        ),
        (
            "",
            '{"regions": {"NIL-1": {"rows": 1, "api_total": 1}, "NIL-1": {"rows": 7, "api_total": 7}}}',
        ),
        ("cut", '{"regions": {"CUT-1": {"rows": 1, "api_total": 1}}'),
        ("trailing", '{"regions": {"TAIL-1": {"rows": 1}}} x'),
        ("quotes", "{'regions': {'QUOTE-1': {'rows': 1}}}"),
        ("list", '[{"regions": {"WRAPPED-1": {"rows": 1}}}]'),
        ("no-map", '{"regions": ["ALD-1"], "seconds": 1}'),
        ("empty", ""),
    ]


def landing_lines():
    revised_records = [
        source_record("ALD-1", hour(n, RECENT_START), str(400 + n % 7))
        for n in range(900, 2800)
    ]
    invalid_records = [
        source_record(code, hour(n, RECENT_START), v)
        for code in ("DRU-1", "NEW-1")
        for n, v in enumerate(BAD_VALUES)
    ]
    schema_drift_records = [
        source_record("ZED", 1, 7),
        source_record(
            "ZED", 2, True, note=None, Value="3", quality={"tags": ["é", 1.5]}
        ),
        source_record("ZED", 3, {"b": 1, "a": [2]}),
        source_record(None, 4),
        source_record("NEW-1", hour(50, RECENT_START), " 12 "),
        *[source_record("ZED", text) for text in BAD_PERIODS],
        {},
    ]
    malformed_lines = [
        "",
        " \t ",
        "[]",
        "null",
        "42",
        '"text"',
        '{"period": "2024',
        "{'value': 1}",
        '{"a":1}{"b":2}',
        "\r",
    ]
    files = {
        "landing/1/demand_ALD-1.json": revised_records,
        "landing/1/demand_DRU-1.json": invalid_records + invalid_records,
        "landing/2/demand_ALD-1.json": revised_records[:5]
        + [source_record("NIL-1", RECENT_START, "8"), source_record("ald-1", 5, "0")],
        "landing/2/demand_.json": [""],
        "_landing/../a b+c%20:é[1]/demand_Z D.json": schema_drift_records,
        "/demand_root.json": malformed_lines,
        "demand_bare.json": malformed_lines
        + [source_record("é-1", datetime(1969, 12, 31, 23), "-1")],
        "landing/1/manifest.json": ["{", "}"],
        "landing/1/Demand_ZED.json": schema_drift_records,
        "landing/3/demand_ZED.json.tmp": schema_drift_records,
        "landing/demand_folder.json/notes.txt": schema_drift_records,
    }
    return [
        (
            path,
            n,
            line if isinstance(line, str) else json.dumps(line),
            datetime(2025, 4, 16 + i % 4, n % 3),
        )
        for i, (path, lines) in enumerate(files.items())
        for n, line in enumerate(lines, 1)
    ]


def api_responses():
    def make_page(code, offset, total, record_count=2, length=2):
        return (
            offset,
            length,
            200,
            page_body(
                total, [source_record(code, offset + n) for n in range(record_count)]
            ),
        )

    http_503 = (2, 2, 503, "busy")
    malformed_records = [
        None,
        7,
        "text",
        [source_record("ODD", 0)],
        source_record("other", 1, 5, note="é"),
        {"value": None},
    ]
    attempts_by_region = {
        "TOTAL": [
            make_page("TOTAL", 0, "5"),
            http_503,
            (2, 2, None, None),
            make_page("TOTAL", 2, 5),
            make_page("TOTAL", 4, 5, 1),
        ],
        "TWICE": [
            make_page("TWICE", 0, 2),
            make_page("TWICE", 0, 9),
            make_page("TWICE", 2, 9),
        ],
        "EMPTY": [make_page("EMPTY", 0, 0, 0)],
        "SHORT": [make_page("SHORT", 0, 9), make_page("SHORT", 2, 9, 0)],
        "NEGATIVE": [make_page("NEGATIVE", 0, -1)],
        "SIXTH": [make_page("SIXTH", 0, 4), *[http_503] * 5, make_page("SIXTH", 2, 4)],
        "ELEVENTH": [
            make_page("ELEVENTH", 0, 4),
            *[http_503] * 10,
            make_page("ELEVENTH", 2, 4),
        ],
        "LATER": [
            (0, 2, 403, "no"),
            make_page("LATER", 0, 6),
            (2, 2, 404, None),
            make_page("LATER", 2, 6),
        ],
        "HOLE": [
            make_page("HOLE", 0, 6),
            make_page("HOLE", 4, 6),
            (2**63 - 1, 2, 200, page_body(6, [{}])),
        ],
        "NO-START": [make_page("NO-START", 2, 4), make_page("NO-START", -2, 4)],
        "UNEVEN": [
            make_page("UNEVEN", 0, 9, 3, 3),
            make_page("UNEVEN", 1, 2),
            make_page("UNEVEN", 3, 9, 6, 6),
        ],
        "a/b c%": [make_page("a/b c%", 0, 2)],
        "ODD": [(0, 9, 200, page_body(6, malformed_records))],
        "ZERO-LENGTH": [
            make_page("ZERO-LENGTH", 0, 2, length=0),
            make_page("ZERO-LENGTH", 0, 2),
        ],
    }
    malformed_bodies = [
        None,
        page_body(2, [source_record("BAD", 0)])[:-1],
        page_body(0, []) + " x",
        f"[{page_body(0, [])}]",
        '{"warning": "maintenance"}',
        '{"response": 5}',
        *[page_body(total, []) for total in (None, 1.0, "-1", " 1", True, [1])],
        *[page_body(1, data) for data in (None, {}, "", {"period": "x"})],
    ]
    requests = [
        (1 + i // 4, code, *attempt)
        for i, (code, attempts) in enumerate(attempts_by_region.items())
        for attempt in attempts
    ]
    requests += [
        (9, f"BAD-{i}", 0, 2, 200, body) for i, body in enumerate(malformed_bodies)
    ]
    return response_rows(requests)


def flag_reviews():
    verdicts = ["fault", "real", "unsure", None, "Fault"]
    return [
        (n, "ALD-1", hour(50 + n // 2, RECENT_START), verdicts[n % 5], RECENT_START)
        for n in range(20)
    ]


def grid_areas():
    return [
        ("ALD", "Alder", "America/New_York"),
        ("DRU", "Drum", "America/St_Johns"),
        ("ZED", None, "Mars/Olympus"),
        ("FLAT", "Flat", None),
        ("UNUSED", "Unused", "Asia/Tokyo"),
    ]


def write_tables(spark, data_dir, empty=False):
    """Write all input tables to ``data_dir`` with the edge-case rows, or with no rows if ``empty`` is set."""
    builders = (
        raw_demand,
        fetch_manifests,
        landing_lines,
        api_responses,
        flag_reviews,
        grid_areas,
    )
    assert [builder.__name__ for builder in builders] == list(INPUT_SCHEMAS)
    for builder in builders:
        df = table(spark, builder.__name__, [] if empty else builder())
        df.coalesce(2).write.parquet(input_path(str(data_dir), builder.__name__))
    return str(data_dir)
