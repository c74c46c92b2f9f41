import numpy as np
import pytest
from lendscope.plans.ingest import ingest_credit_file, validate_on_credit_files
from lendscope.sources.intake import parse_lines
from lendscope.sources.sinks import write_csv_once
from lendscope.sources.tables import read_csv

# Raw intake lines below are made up for the test.
LINE = "A12 30 A33 A45 1985 A62 A74 1 A94 A102 3 A122 41 A142 A153 2 A171 0 A191 A202 {o}"


def test_parse_lines(spark):
    rows = [("f1", 1, LINE.format(o=1) + "\r"), ("f1", 2, "  " + LINE.format(o=2).replace(" ", "\t", 3)),
            ("f1", 3, ""), ("f1", 4, LINE.format(o=1) + " extra"), ("f1", 5, LINE.format(o=3).replace("30", "30m", 1)),
            ("f1", 6, LINE.format(o=7)), ("f1", 1, LINE.format(o=1) + "\r")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    parsed, rejects = parse_lines(df)
    p = {r.line_no: r for r in parsed.collect()}
    rj = {r.line_no: r.reason for r in rejects.collect()}
    assert sorted(p) == [1, 2, 6] and p[1].target == 0 and p[2].target == 1 and p[6].target is None
    assert p[1].credit_amount == 1985.0 and p[1].foreign_worker == "A202"
    assert rj[3] == "blank line" and rj[4] == "expected 21 fields, found 22"
    assert rj[5] == "not an integer: duration"


def test_csv_comes_back_as_written(spark, tmp_path):
    rows = [(1, None, 1.5, "a"), (None, "", None, " padded\t"), (3, 'say "hi"', float("inf"), "back\\slash"),
            (4, "a,b", 1e-300, "\\"), (5, "null", -0.1, "é\r"), (6, "#x", 1e22, '"')]
    table = spark.createDataFrame(rows, "n int, s string, d double, t string")
    path = str(tmp_path / "table")
    write_csv_once(table, path)
    write_csv_once(table.limit(1), path)  # it exists, so nothing happens
    back = read_csv(spark, path, table.schema)
    assert back.schema == table.schema and sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))
    with pytest.raises(Exception, match="(?i)header|schema"):
        read_csv(spark, path, "n int, other string, d double, t string").collect()
