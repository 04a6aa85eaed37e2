"""CSV extracts: column types from all cells, large files in many tasks, dictionary lines in order."""

import pytest

from hearth.sources.tables import read_csv_inferred, read_dictionary_csv, read_dictionary_table, write_csv_extract

CELLS = {
    "small": (["1", "-2147483648", ""], "int"), "code": (["01", "10", ""], "int"), "large": (["1", "2147483648", ""], "bigint"),
    "huge": (["1", "12345678901234567890", ""], "double"), "decimal": (["1", "-.5", "1.0E-5"], "double"),
    "day": (["2020-01-01", "2020-01-02", ""], "string"), "flag": (["true", "false", ""], "string"), "time": (["2020-01-01 00:00:00", "", ""], "string"),
    "mixed": (["1", "n/a", "2.5"], "string"), "spaces": (["1", " 2", "3"], "string"), "grouped": (["1,000", "2", "3"], "string"),
    "none": (["", "", ""], "string"), "nan": (["NaN", "1", "2"], "string"),
}


def test_types_come_from_all_cells(spark, tmp_path):
    rows = [tuple(cells[i] or None for cells, _ in CELLS.values()) for i in range(3)]
    path = write_csv_extract(spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in CELLS)), f"{tmp_path}/extract")
    table = read_csv_inferred(spark, path)
    assert dict(table.dtypes) == {name: kind for name, (_, kind) in CELLS.items()}
    assert sorted(r["code"] or 0 for r in table.collect()) == [0, 1, 10]
    assert table.where("none is null").count() == 3


def test_a_large_file_is_read_by_many_tasks(spark, tmp_path):
    (tmp_path / "large.csv").write_text("id,note\n" + "".join(f'{i},"a ""quoted"", note"\n' for i in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        table = read_csv_inferred(spark, f"{tmp_path}/large.csv")
        assert table.rdd.getNumPartitions() > 5
        assert (table.count(), table.dtypes) == (20_000, [("id", "int"), ("note", "string")])
        assert table.where("note = 'a \"quoted\", note'").count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_quoted_line_breaks(spark, tmp_path):
    (tmp_path / "breaks.csv").write_text('id,note\n1,"two\nlines"\n2,one\n')
    assert [tuple(r) for r in read_csv_inferred(spark, f"{tmp_path}/breaks.csv", line_breaks=True).collect()] == [(1, "two\nlines"), (2, "one")]


@pytest.mark.parametrize("split", [False, True])
def test_dictionary_csv_equals_the_stored_dictionary(spark, sf0001, tmp_path, split):
    stored = read_dictionary_table(spark, sf0001).orderBy("line_no")
    lines = stored.select("column_name", "vertical", "detail").toPandas()
    lines.to_csv(f"{tmp_path}/verticals.csv", header=False, index=False)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000" if split else before)
    try:
        found = [tuple(r) for r in read_dictionary_csv(spark, f"{tmp_path}/verticals.csv").orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == [(r["line_no"], r["column_name"], r["vertical"].lower(), r["detail"].lower()) for r in stored.collect()]
