"""Builders for small synthetic test inputs. Naive datetimes are UTC."""

import json
from datetime import datetime, timedelta

from loadlens.sources.inputs import INPUT_SCHEMAS

START = datetime(2024, 1, 1)
# JSON number literals whose text would change in a round trip through float.
NUMBERS = ["1.50", "12345678.90", "1e999", "0.12345678901234567890123", "-2E+3"]


def hour(offset, start=START):
    return start + timedelta(hours=offset)


def day(offset, start=START):
    return start.date() + timedelta(days=offset)


def period(when):
    """Format an hour offset or datetime as a period string. Return strings and None unchanged."""
    when = hour(when) if isinstance(when, int) else when
    return when.isoformat()[:13] if isinstance(when, datetime) else when


def raw_row(
    code,
    when,
    value,
    *,
    kind="D",
    name="Alpha",
    units="MWh",
    rescued=None,
    file="a",
    load=1,
):
    """Build a raw record. ``load`` is an ingestion timestamp or a load sequence number (higher is later)."""
    loaded_at = (
        load
        if isinstance(load, datetime)
        else datetime(2025, 4, 1) + timedelta(days=load)
    )
    return (
        code,
        period(when),
        name,
        kind,
        None if value is None else str(value),
        units,
        rescued,
        file,
        loaded_at,
    )


def table(spark, name, rows):
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(rows, INPUT_SCHEMAS[name])


def make_raw_table(spark, rows):
    return table(spark, "raw_demand", rows)


def make_raw_table_from_series(spark, series):
    """Build a raw table from ``{code: {hour: value}}``."""
    return make_raw_table(
        spark,
        [
            raw_row(code, *reading)
            for code, readings in series.items()
            for reading in readings.items()
        ],
    )


def make_daily_table(spark, series, hours_ok=None):
    """Build a daily table from ``{code: {day offset: load}}``; ``hours_ok`` sets valid hours per ``(code, day)``."""
    rows = [
        (
            code,
            code.title(),
            day(offset),
            float(load),
            float(load),
            (hours_ok or {}).get((code, offset), 24),
        )
        for code, loads in series.items()
        for offset, load in loads.items()
    ]
    columns_ddl = "day_utc date, avg_load_mw double, peak_load_mw double, hours_ok long"
    return spark.createDataFrame(
        rows, f"region_code string, region_name string, {columns_ddl}"
    )


def source_record(code, when, value="100", **extra_fields):
    """Build a record in the source API format."""
    series_fields = {"respondent": code, "respondent-name": "Alpha", "type": "D"}
    return {
        "period": period(when),
        **series_fields,
        "value": value,
        "value-units": "MWh",
        **extra_fields,
    }


def page_body(total, records):
    return json.dumps({"response": {"total": total, "data": records}})


def response_rows(requests):
    """Build ``api_responses`` rows from ``(download_id, code, offset, length, status, body)`` in request order."""
    return [
        (
            index,
            download_id,
            code,
            period(0),
            offset,
            length,
            hour(index),
            100 + index,
            status,
            body,
        )
        for index, (download_id, code, offset, length, status, body) in enumerate(
            requests
        )
    ]


def write_lines(path, lines):
    """Write lines to a landing file, serializing dicts as JSON."""
    path.parent.mkdir(parents=True, exist_ok=True)
    serialized_lines = [
        json.dumps(line) if isinstance(line, dict) else line for line in lines
    ]
    path.write_text("".join(f"{text}\n" for text in serialized_lines), encoding="utf-8")


def values(rows, *columns):
    """Collect the selected columns as tuples, sorted with nulls first. Return scalars if one column is given."""
    collected = [tuple(row) for row in rows.select(*columns or rows.columns).collect()]
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in collected] if len(columns) == 1 else collected
