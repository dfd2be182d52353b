"""Test landing file naming, lineage and rescued data handling. Malformed lines are synthetic."""

import json

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType
from loadlens.plans import loading
from loadlens.sources import landing, text_files
from tests.compare import assert_same
from tests.rows import NUMBERS, values, write_lines


def parse_lines(spark, lines, schema=landing.RECORD_SCHEMA):
    lines_df = spark.createDataFrame(list(enumerate(lines)), "n int, line string")
    return landing.parse_records(lines_df, schema).orderBy("n").collect()


def test_parsed_values_preserve_json_text(spark):
    json_values = ["1.50", "1e3", "12345678.5", "-7", "true", '{"b":1.5,"a":[null]}']
    rows = parse_lines(
        spark,
        [f'{{"value": {text}, "type": " \\u00e9: 1.0\\""}}' for text in json_values],
    )
    assert [(row.value, row.type) for row in rows] == [
        (text, ' é: 1.0"') for text in json_values
    ]


def test_rescued_values_preserve_json_text(spark):
    json_values = [*NUMBERS, r'["\u00e9\/🙂\\",{"\"":-0}]']
    rows = parse_lines(
        spark, [f'{{ "value" : {text} ,\t"\\u0078":{text}}}' for text in json_values]
    )
    assert [(row.value, row.rescued_data) for row in rows] == [
        (text, f'{{"x":{text}}}') for text in json_values
    ]


def test_duplicate_keys_keep_last_value(spark):
    (row,) = parse_lines(
        spark,
        [
            '{"value": "1", "z": 1, "value": 2.50, "z": null, "Z": {"k": 1, "k": 2}, "é": []}'
        ],
    )
    assert (row.value, row.rescued_fields) == ("2.50", "Z,z,é")
    assert json.loads(row.rescued_data) == {"z": None, "Z": {"k": 2}, "é": []}


def test_nested_duplicate_keys_are_rescued_when_variant_disallows_duplicates(spark):
    strict_session = spark.newSession()
    strict_session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    (row,) = parse_lines(strict_session, ['{"extra": {"k": 1, "k": 2}, "value": "1"}'])
    assert (row.value, row.rescued_data) == ("1", '{"extra":{"k":1,"k":2}}')


def test_malformed_or_non_object_json_is_rescued_as_corrupt_record(spark):
    lines = [
        '{"value": "1"}' + suffix
        for suffix in (" x", "}", "]", ",", ', {"value": "2"}', '{"value": "2"}')
    ]
    lines += [
        '[{"value": "1"}]',
        "{'value': '1'}",
        '{"value": NaN}',
        '{"value": 01}',
        '{"value": [1',
        "null",
    ]
    lines += [
        '{"value":"2"}],"x":[1',
        '{"value":"1"}],"closed":true} junk',
        '{"value":"1"},{"_seal":"0"}] junk',
    ]
    rows = parse_lines(spark, lines)
    assert [(row.value, json.loads(row.rescued_data)) for row in rows] == [
        (None, {"_corrupt_record": line}) for line in lines
    ]


def test_type_mismatch_is_rescued(spark):
    rows = parse_lines(
        spark,
        ['{"value": "12"}', '{"value": "n/a"}', "{}"],
        StructType().add("value", "double"),
    )
    assert [(row.value, row.rescued_data) for row in rows] == [
        (12, None),
        (None, '{"value":"n/a"}'),
        (None, None),
    ]


def test_infers_schema_from_files_matching_custom_glob(spark, tmp_path):
    write_lines(tmp_path / "series_A.json", [{"value": 7, "note": "x"}])
    write_lines(tmp_path / "demand_A.json", [{"other": 1}])
    inferred_df = landing.read_landing(
        spark, str(tmp_path), "series_*.json", schema=None
    )
    assert inferred_df.dtypes == [("note", "string"), ("value", "bigint")]


def test_plain_and_rescue_readers_match_on_schema_fields(spark, sample_dir):
    plain_df = loading.read_landing(spark, sample_dir)
    columns = [name.replace("-", "_") for name in plain_df.columns]
    rescue_df = loading.read_with_rescue(spark, sample_dir).select(*columns)
    assert_same(plain_df.toDF(*columns).dropna("all"), rescue_df.dropna("all"))


def test_special_paths_round_trip_without_path_traversal(spark, tmp_path):
    paths = [
        "a/plain.json",
        "../up",
        "/abs//x",
        "_hidden/.dot",
        "sp ace+%41:é*[1]",
        "@piece-2/@",
        "k=v/x",
        "end/",
    ]
    rows = [(path, n, f"{path} {n}") for path in paths for n in range(1, 6)]
    landing_dir = tmp_path / "land ing"
    lines_df = spark.createDataFrame(
        rows, "file_path string, line_no long, line string"
    )
    assert landing.restore_files(lines_df, str(landing_dir), lines_per_piece=3) == len(
        paths
    )
    assert values(
        text_files.read_lines(spark, str(landing_dir)), "file_path", "line"
    ) == values(lines_df.drop("line_no"))
    assert list(tmp_path.iterdir()) == [landing_dir]
    assert (landing_dir / "a/plain.json").read_text() == "".join(
        f"a/plain.json {n}\n" for n in range(1, 6)
    )
    assert values(
        text_files.list_files(spark, str(landing_dir)), "file_path"
    ) == sorted(paths)


def test_large_file_is_restored_as_single_file_and_fully_overwritten(spark, tmp_path):
    for line_count in (100_005, 3):
        lines_df = spark.range(line_count).selectExpr(
            "'demand_A.json' AS file_path", "id AS line_no", "string(id) AS line"
        )
        assert landing.restore_files(lines_df.repartition(4), str(tmp_path)) == 1
        assert [file.read_text().split() for file in tmp_path.iterdir()] == [
            list(map(str, range(line_count)))
        ]
        assert values(text_files.list_files(spark, str(tmp_path)), "file_path") == [
            "demand_A.json"
        ]


def test_supports_non_default_hadoop_file_system(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./lake", tmp_path.as_uri()
    )
    lines_df = spark.createDataFrame(
        [("1/demand_A.json", 1, '{"value": "5"}')], ["file_path", "line_no", "line"]
    )
    landing.restore_files(lines_df, "viewfs://lake/lake")
    raw_df = landing.read_with_rescue(spark, "viewfs://lake/lake")
    assert values(raw_df, "source_file", "value") == [("1/demand_A.json", "5")]


def test_failed_task_exposes_no_partial_file_and_retry_is_idempotent(spark, tmp_path):
    (tmp_path / "_stage").mkdir()
    chunks = pa.record_batch(
        {
            "file_path": ["a", "b", "b"],
            "piece": [0, 0, 1],
            "text": ["a1\n", "b1\n", "b2\n"],
        }
    )
    (batch,) = text_files._stage_chunks(tmp_path.as_uri(), "_stage", [chunks])

    def yield_partial_batch_then_fail():
        yield batch[:2]
        raise InterruptedError

    with pytest.raises(InterruptedError):
        list(
            text_files._assemble_files(
                tmp_path.as_uri(), "_stage", yield_partial_batch_then_fail()
            )
        )
    assert values(text_files.read_lines(spark, str(tmp_path)), "line") == ["a1"]
    list(text_files._assemble_files(tmp_path.as_uri(), "_stage", [batch]))
    assert values(text_files.read_lines(spark, str(tmp_path)), "line") == [
        "a1",
        "b1",
        "b2",
    ]
