"""Test file ingestion. All malformed lines are synthetic test data."""

import csv
import math
import re

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from holdfast.presets import SHOP
from holdfast.settings import Settings
from holdfast.sources import files
from holdfast.sources.text_lines import read_numbered_lines
from tests.helpers import column, rows

COLUMNS = {"id": "bigint", "y": "int", "x": "double", "t": "string"}
SETTINGS = Settings(columns=COLUMNS, id_column="id", label_column="y")

VALID_LINES = {
    "1,0,1.5,plain": (1, 0, 1.5, "plain"),
    '"2","-0","-7","a, ""b"""': (2, 0, -7.0, 'a, "b"'),
    '3,NA,"NaN",""': (3, None, None, None),
    "4,,null, NA ": (4, None, None, " NA "),
    '5,1,1,"' + 'x"",' * 30_000 + '"': (5, 1, 1.0, 'x",' * 30_000),
}
INVALID_LINES = {
    '1,0,1,"open': "bad_quotes",
    '1,0,1,27"': "bad_quotes",
    '1,0,1,"a"b': "bad_quotes",
    "1,0,1": "field_count",
    "1,0,1,a,": "field_count",
    " ": "field_count",
    "N/A,0,1,a": "missing_id",
    "id,y,x,t": "bad_value:id",
    "1,2147483648,1,a": "bad_value:y",
    "1,1.0,1,a": "bad_value:y",
    "1, 1,1,a": "bad_value:y",
    "1,0,1e3,a": "bad_value:x",
    '1,0,"1,5",a': "bad_value:x",
    "1,0,1.,a": "bad_value:x",
    f"1,0,{'9' * 400},a": "bad_value:x",
}


@pytest.fixture
def export(frame):
    def make_lines_df(**contents):
        lines = [
            (name, line_no, text)
            for name, texts in contents.items()
            for line_no, text in enumerate(texts, start=1)
        ]
        return frame("file_name string, line_no int, line_text string", lines)

    return make_lines_df


def reference_parse_line(header: list[str], line: str) -> tuple | None:
    fields = next(csv.reader([line]))
    if not re.fullmatch(r'(("([^"]|"")*"|[^",]*),)+', line + ",") or len(fields) != len(
        header
    ):
        return None
    values = []
    limits = {"int": 2**31, "bigint": 2**63}
    for name, dtype in SHOP.columns.items():
        text = fields[header.index(name)]
        if text in ("", "NA", "N/A", "NaN", "null"):
            values.append(None)
        elif dtype == "string":
            values.append(text)
        elif (
            dtype == "double"
            and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)
            and math.isfinite(float(text))
        ):
            values.append(float(text))
        elif (
            dtype != "double"
            and re.fullmatch("-?[0-9]+", text)
            and -limits[dtype] <= int(text) < limits[dtype]
        ):
            values.append(int(text))
        else:
            return None
    return None if values[0] is None else tuple(values)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    texts = [f"line {i}" if i % 50 else "" for i in range(1, 400)]
    (tmp_path / "large.csv").write_text("\r\n".join(texts), newline="")
    (tmp_path / "small.csv").write_text("only\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        lines_df = read_numbered_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    large_file_df = lines_df.filter("endswith(file_name, 'large.csv')")
    assert sorted(large_file_df.select("line_no", "line_text").collect()) == list(
        enumerate(texts, start=1)
    )
    assert column(lines_df.filter("line_text = 'only'"), "line_no", "line_no") == [1]


def test_tables_and_documents_round_trip(spark, frame, tmp_path):
    data = [
        (1, 0.1, ' a, "b"\\ '),
        (2, None, "玩具\nmore"),
        (3, 1e-300, None),
        (4, 0.0, ""),
    ]
    df = frame("id int, x double, t string", data)
    for _ in range(2):
        files.write_csv(df, f"{tmp_path}/csv")
        files.write_json(df, f"{tmp_path}/json")
    files.write_document(spark, {"names": ["a\nb"]}, f"{tmp_path}/document")
    assert rows(files.read_csv(spark, f"{tmp_path}/csv", multi_line=True)) == rows(df)
    assert rows(files.read_json(spark, f"{tmp_path}/json", df.schema)) == rows(df)
    assert files.read_document(spark, f"{tmp_path}/document") == {"names": ["a\nb"]}


def test_writers_do_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            files.write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_readers_fail_on_missing_empty_and_malformed_files(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "ragged.csv").write_text("a,b\n1,2,3\n")
    (tmp_path / "cut.json").write_text('{"a": ')
    with pytest.raises(FileNotFoundError):
        files.read_csv(spark, f"{tmp_path}/absent.csv")
    with pytest.raises(ValueError, match="empty"):
        files.read_csv(spark, f"{tmp_path}/empty.csv")
    with pytest.raises((Py4JJavaError, PySparkException), match="MALFORMED_RECORD"):
        files.read_csv(spark, f"{tmp_path}/ragged.csv").collect()
    with pytest.raises((Py4JJavaError, PySparkException), match="MALFORMED_RECORD"):
        files.read_json(spark, f"{tmp_path}/cut.json", "a int").collect()
