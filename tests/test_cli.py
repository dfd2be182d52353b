"""End-to-end CLI tests, from download to stored tables."""

import pytest

from loadlens import cli
from loadlens.plans import catalog
from loadlens.session import build_session
from tests.fake_source import ACCESS_KEY, FakeSource
from tests.rows import page_body, source_record, values, write_lines


def run(*args):
    cli.main([str(arg) for arg in args])


def test_download_refresh_reconcile_and_merge(spark, tmp_path, monkeypatch, capsys):
    body = page_body(
        2,
        [
            source_record("A", "2023-01-05T00", "100"),
            source_record("A", "2024-01-05T00", "125", note="late"),
        ],
    )
    fake_source = FakeSource(tmp_path, {("A", 0): [(404, None), (200, body)]})
    monkeypatch.setattr(cli, "_connection", lambda _args: fake_source.connection())
    landing_args = ["--landing", tmp_path / "landing"]
    table_args = [
        "--namespace",
        "from_cli",
        "--location",
        tmp_path / "tables",
        "--run-date",
        "2024-02-10",
    ]

    download_args = [
        "download",
        "--endpoint",
        "unused",
        "--regions",
        "A",
        "--download-id",
        7,
        *landing_args,
    ]
    with pytest.raises(SystemExit, match="--resume"):
        run(*download_args, "--run-date", "2024-02-10", "--years", 2)
    run(*download_args, "--resume")
    assert [query["start"] for query in fake_source.queries()] == ["2022-02-01T00"] * 2

    run("check", *landing_args, "--output", tmp_path / "upload")
    assert values(spark.read.parquet(str(tmp_path / "upload")), "status") == [
        "not_data",
        "ok",
    ]
    run("refresh", *landing_args, *table_args, "--adopt-new-fields")
    assert values(spark.table("from_cli.raw"), "note") == [None, "late"]
    assert "|25.0" in capsys.readouterr().out
    run("reconcile", *landing_args, *table_args, "--output", tmp_path / "checked")
    assert values(spark.read.parquet(str(tmp_path / "checked")), "counts_match") == [
        True
    ]

    write_lines(
        tmp_path / "new/demand_A.json", [source_record("A", "2024-01-05T00", "150")]
    )
    run("merge", "--landing", tmp_path / "new", "--load-id", "late", *table_args)
    assert values(spark.table("from_cli.growth"), "yoy_growth_pct") == [50]
    run("rebuild", *table_args, "--spike-factor", 4)
    assert values(spark.table("from_cli.growth"), "yoy_growth_pct") == [50]

    run("withdraw", "demand_A.json", *table_args)
    assert values(spark.table("from_cli.growth"), "yoy_growth_pct") == [25]
    run("compact", *table_args[:4])
    assert values(spark.table("from_cli.hourly"), "demand_mwh") == [100, 125]
    assert f"{tmp_path}/tables/hourly-" in capsys.readouterr().out


def test_ingest_stream_feeds_coverage_stream(spark, tmp_path):
    write_lines(
        tmp_path / "landing/demand_A.json",
        [source_record("A", 0), source_record("A", 3)],
    )
    table_args = ["--namespace", "streams_from_cli", "--location", tmp_path / "tables"]
    run("stream", "ingest", "--input", tmp_path / "landing", *table_args)
    run("stream", "coverage", "--input", tmp_path / "tables/raw", *table_args)
    assert values(spark.table("streams_from_cli.open_gaps"), "hours_missing") == [2]


def test_access_key_is_read_only_from_environment(monkeypatch):
    download_args = [
        "download",
        "--endpoint",
        "unused",
        "--regions",
        "A",
        "--download-id",
        1,
        "--landing",
        "unused",
    ]
    monkeypatch.delenv(cli.ACCESS_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=cli.ACCESS_KEY_VARIABLE):
        run(*download_args)
    with pytest.raises(SystemExit):
        run(*download_args, "--access-key", ACCESS_KEY)


def test_queries_can_be_listed_and_run(spark, odd_dir, capsys):
    run("list")
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.queries())
    run("query", "month_bounds", "--data-dir", odd_dir, "--run-date", "2024-12-05")
    assert "2024-11-01" in capsys.readouterr().out


def test_session_defaults_do_not_override_existing_config(spark):
    assert build_session().conf.get("spark.sql.session.timeZone") == "Pacific/Chatham"
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"
