"""Test pagination, retries, landing files, manifests and restarts against fake and recorded sources."""

import json
import urllib.error

import pytest
from loadlens.sources import live
from tests.fake_source import ACCESS_KEY
from tests.rows import page_body, source_record, table, values


def make_page_responses(code, record_count, total=None):
    """Build fake API responses for a series of ``record_count`` records with a page size of two."""
    records = [source_record(code, n) for n in range(record_count)]
    return {
        (code, offset): [
            (200, page_body(total or record_count, records[offset : offset + 2]))
        ]
        for offset in range(0, 9, 2)
    }


def read_landed_records(landing_dir, file_name):
    return [
        json.loads(line) for line in (landing_dir / file_name).read_text().splitlines()
    ]


def test_http_get_returns_only_status_on_network_error(monkeypatch):
    url = f"https://source.invalid/?api_key={ACCESS_KEY}"
    errors = [
        urllib.error.HTTPError(url, 403, url, {}, None),
        urllib.error.URLError(url),
        TimeoutError(url),
    ]

    def raise_next_error(*_args, **_kwargs):
        raise errors.pop(0)

    monkeypatch.setattr("urllib.request.urlopen", raise_next_error)
    assert [live.http_get(url) for _ in range(3)] == [
        (403, None),
        (None, None),
        (None, None),
    ]
