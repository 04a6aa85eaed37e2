"""Loading: exactly once, empty files, text as stored, and plans without needless shuffles."""

import pytest
from hearth.operators.profiling import describe_columns
from hearth.plans import profiling
from hearth.sources.tables import read_csv_inferred, write_csv_extract


def _part(n):
    return f"part-{n:05d}-tid-1-c000.gz.parquet"


def test_counting_rows_plans_no_round_robin(spark, sf0001, capsys):
    profiling.table_shape(spark, sf0001).explain()
    assert "RoundRobin" not in capsys.readouterr().out


def test_csv_keeps_spaces(spark, tmp_path):
    rows = [(1, " Y"), (2, "  "), (3, None)]
    path = write_csv_extract(spark.createDataFrame(rows, "id int, flag string"), f"{tmp_path}/extract")
    assert sorted(map(tuple, read_csv_inferred(spark, path).collect())) == rows


def test_bounds_have_no_exponent(spark):
    found = describe_columns(spark.createDataFrame([(12345678.5, "b"), (0.0001, "a")], "x double, t string"))
    assert {r["column_name"]: (r["n"], r["min"], r["max"]) for r in found.collect()} == {"x": (2, "0.0001", "12345678.5"), "t": (2, "a", "b")}
