import json
import uuid
from datetime import UTC, datetime
from itertools import chain, product

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from freightlens.sources.csv_files import read_csv, write_csv
from freightlens.sources.json_files import read_json, read_json_records, write_json
from freightlens.sources.reports import write_report
from freightlens.sources.schema_checks import SchemaDrift, SchemaMismatchError
from freightlens.sources.streams import (
    messages_from_kafka,
    read_parquet_stream,
    write_stream,
)
from tests.builders import at, collect_by_key, create_df, records

TYPED_SCHEMA = "id long, text string, number double, instant timestamp, flag boolean"

# Synthetic strings that file formats tend to corrupt.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  padded  ",
        "007",
        "null",
        "NULL",
        "\\N",
        "#comment",
        "\ufeffmarked",
    ),
    *(
        '"',
        '""',
        '"quoted"',
        'in"side',
        "a,b",
        "back\\slash",
        "end\\",
        '\\"',
        "tab\there",
    ),
    *("line\nbreak", "\n", "windows\r\nbreak", "old\rbreak", "id,text", "café 倉庫 🚚"),
]


def build_typed_rows(texts):
    numbers = [0.1 + 0.2, -1e-300, 1.7976931348623157e308, None]
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
        at(seconds=0.000001),
        None,
    ]
    return [
        (n, text, numbers[n % 4], timestamps[n % 3], [True, False, None][n % 3])
        for n, text in enumerate(texts)
    ]


def collect_sorted(df):
    return records(df.orderBy("id"))


def test_csv_round_trip_preserves_values(strained_spark, tmp_path):
    df = create_df(strained_spark, TYPED_SCHEMA, build_typed_rows(EDGE_CASE_TEXTS))
    write_csv(df.repartition(3), str(tmp_path / "csv"))
    assert collect_sorted(
        read_csv(strained_spark, str(tmp_path / "csv"), df.schema)
    ) == collect_sorted(df)


def assert_csv_round_trip(spark, output_dir, texts):
    rows = [(text, row_id, text) for row_id, text in enumerate(texts)]
    df = create_df(spark, "first string, id long, last string", rows)
    write_csv(df, str(output_dir / "csv"))
    assert collect_sorted(
        read_csv(spark, str(output_dir / "csv"), df.schema)
    ) == collect_sorted(df)


def test_csv_round_trip_preserves_special_character_sequences(spark, tmp_path):
    sequences = (product('a ,"\\\r\n\0#', repeat=length) for length in range(5))
    assert_csv_round_trip(spark, tmp_path, map("".join, chain(*sequences)))


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(st.lists(st.text(), min_size=150, max_size=200))
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    assert_csv_round_trip(spark, tmp_path_factory.mktemp("texts"), texts)


def test_unparseable_csv_values_become_null(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"weight,id,name\r\nheavy,1,x\r\n2.5,2,y\r\n")
    schema = StructType.fromDDL("id int, weight double, name string")
    loaded_df = read_csv(spark, str(tmp_path), schema)
    assert loaded_df.columns == ["id", "weight", "name"]
    assert collect_by_key(loaded_df, "id", "weight", "name") == {
        1: (None, "x"),
        2: (2.5, "y"),
    }


def test_csv_header_must_match_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,mass\n1,2\n")
    with pytest.raises(
        SchemaMismatchError, match="missing columns: weight; extra columns: mass"
    ):
        read_csv(spark, str(tmp_path), StructType.fromDDL("id int, weight double"))


def test_read_csv_rejects_inconsistent_headers_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,weight\n1,2\n")
    (tmp_path / "b.csv").write_text("weight,id\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(
            spark, str(tmp_path), StructType.fromDDL("id int, weight double")
        ).collect()


def test_csv_columns_default_to_string_unless_schema_is_inferred(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,weight\n1,2.5\n")
    assert read_csv(spark, str(tmp_path)).dtypes == [
        ("id", "string"),
        ("weight", "string"),
    ]
    inferred_df = read_csv(spark, str(tmp_path), infer_schema=True)
    assert inferred_df.dtypes == [("id", "int"), ("weight", "double")]


def test_read_json_separates_malformed_lines(spark, tmp_path):
    # The malformed lines are synthetic test data.
    malformed_lines = [
        '{"id": 3, "code": "cut',
        "PING",
        '[{"id": 4}]',
        '{"id": 5} tail',
    ]
    valid_lines = [
        '{"code": 7, "id": 1, "tags": ["a"]}',
        '{"id": 2, "code": "\\u00e9\\n"}',
        "{}",
    ]
    (tmp_path / "a.json").write_text(
        "\n".join([*valid_lines, "", "  ", *malformed_lines])
    )
    result = read_json(spark, str(tmp_path), text_fields=["code", "note"])
    assert collect_by_key(result.records, "id", "code", "note", "tags") == {
        1: ("7", None, ["a"]),
        2: ("é\n", None, None),
        None: (None, None, None),
    }
    assert [row["text"] for row in records(result.broken)] == malformed_lines


def test_json_type_mismatch_nulls_field_and_keeps_record(spark, tmp_path):
    valid_lines = [
        '{"speed": 5, "gps": {"x": 1}, "id": "A"}',
        '{"speed": "", "gps": "", "id": "B"}',
    ]
    # The malformed lines are synthetic test data.
    malformed_lines = ['{"id":"E"},"x":1', '{"id":"F"},"closed":true} junk']
    (tmp_path / "a.json").write_text("\n".join([*valid_lines, *malformed_lines]))
    result = read_json(spark, str(tmp_path))
    assert collect_by_key(result.records, "id", "speed", "gps") == {
        "A": (5, {"x": 1}),
        "B": (None, None),
    }
    assert [row["text"] for row in records(result.broken)] == malformed_lines


def test_json_fields_may_differ_only_in_case(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"Note": "loud", "note": "quiet", "a.b": 1}')
    loaded_df = read_json(spark, str(tmp_path), text_fields=["note"]).records
    assert records(loaded_df) == [{"note": "quiet", "Note_2": "loud", "a.b": 1}]


def test_multiline_json_loads_valid_documents_and_quarantines_malformed(
    spark, tmp_path
):
    (tmp_path / "object.json").write_text(json.dumps({"id": 1}, indent=2))
    (tmp_path / "array.json").write_text(json.dumps([{"id": 2}, {"id": 3}], indent=2))
    (tmp_path / "cut.json").write_text('{\n"id": 4')
    result = read_json(spark, str(tmp_path), multi_line=True)
    valid_df = result.quarantine(str(tmp_path / "broken"))
    assert [row["id"] for row in collect_sorted(valid_df)] == [1, 2, 3]
    assert records(spark.read.parquet(str(tmp_path / "broken"))) == [
        {"text": '{\n"id": 4'}
    ]


def test_json_export_round_trips_and_omits_null_fields(strained_spark, tmp_path):
    df = create_df(strained_spark, TYPED_SCHEMA, build_typed_rows(EDGE_CASE_TEXTS))
    write_json(df, str(tmp_path / "json"))
    stored_df = read_json_records(strained_spark, str(tmp_path / "json"), df.schema)
    assert collect_sorted(stored_df.drop("json_record")) == collect_sorted(df)
    first_record = json.loads(collect_sorted(stored_df)[0]["json_record"])
    assert "text" not in first_record
    assert (
        datetime.fromisoformat(first_record["instant"])
        == collect_sorted(df)[0]["instant"]
    )


@pytest.mark.parametrize("as_json", [False, True])
def test_write_report_overwrites_existing_sections(spark, tmp_path, as_json):
    write_report(
        {"a": spark.range(5), "b": spark.range(1)}, str(tmp_path), as_json=as_json
    )
    sections = write_report(
        {"a": spark.range(2), "b": spark.range(0)}, str(tmp_path), as_json=as_json
    )
    assert collect_sorted(sections["a"]) == [{"id": 0}, {"id": 1}]
    assert sections["b"].count() == 0


def test_schema_drift_reports_each_finding_type(spark):
    drift = SchemaDrift(
        StructType.fromDDL("same int, retyped double, moved string, gone date"),
        StructType.fromDDL("same int, retyped string, Gone date, moved string"),
    )
    assert [tuple(row) for row in drift.findings(spark).collect()] == [
        ("same", "int", "int", 1, 1, "ok"),
        ("retyped", "double", "string", 2, 2, "type_mismatch"),
        ("moved", "string", "string", 3, 4, "moved"),
        ("gone", "date", None, 4, None, "missing"),
        ("Gone", None, "date", None, 3, "extra"),
    ]
    assert tuple(drift.verdict(spark).first()) == (False, ["gone"], ["Gone"])
    with pytest.raises(SchemaMismatchError, match="gone.*Gone.*retyped"):
        drift.require_compatible()


@pytest.mark.parametrize(
    ("actual", "is_valid"),
    [
        ("a int NOT NULL, b int", True),
        ("a int, b int", False),
        ("b int, a int NOT NULL", False),
    ],
)
def test_only_strict_validation_checks_column_order_and_nullability(
    spark, actual, is_valid
):
    drift = SchemaDrift(
        StructType.fromDDL("a int NOT NULL, b int"), StructType.fromDDL(actual)
    )
    drift.require_compatible()
    assert tuple(drift.verdict(spark).first()) == (is_valid, [], [])


def test_kafka_records_get_distinct_message_ids(spark):
    schema = "partition int, offset long, timestamp timestamp, value binary"
    rows = [(0, 1, at(0), "é".encode()), (1, 1, at(1), None), (1, 0, at(2), b"{}")]
    payloads = collect_by_key(
        messages_from_kafka(create_df(spark, schema, rows)), "message_id", "payload"
    )
    assert list(payloads.values()) == ["é", None, "{}"]


def test_stream_resumes_from_checkpoint_and_processes_only_new_files(spark, tmp_path):
    source, target, checkpoint = (
        str(tmp_path / name) for name in ("in", "out", "checkpoint")
    )
    for start_id in (0, 3):
        spark.range(start_id, start_id + 3).write.parquet(source, mode="append")
        stream_df = read_parquet_stream(spark, source, StructType.fromDDL("id long"))
        write_stream(stream_df, "parquet", checkpoint, path=target).awaitTermination()
    assert [row["id"] for row in collect_sorted(spark.read.parquet(target))] == list(
        range(6)
    )
