"""Current records, drift between export files, cluster descriptions and exact medians."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearth.operators.drift import part_drift
from hearth.operators.ranges import lower_median
from hearth.plans import deliveries


@pytest.mark.parametrize("values", [[], [None], [3.0], [4.0, 1.0], [5.0, 1.0, 1.0, None, 9.0], list(map(float, range(1000)))])
def test_lower_median(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(3)
    known = sorted(v for v in values if v is not None)
    assert lower_median(df, "v") == (len(known), known[(len(known) - 1) // 2] if known else None)


def test_drift_matches_plain_comparison(spark):
    rng = np.random.default_rng(2)
    # Made-up files: numbers shifted by file, a skewed code, and one file without numbers.
    rows = [
        (i, f"f{i % 4}", None if i % 4 == 3 or i % 11 == 0 else float(rng.integers(0, 9) + i % 4), "abc"[int(rng.integers(0, 3)) * (i % 4 > 0)])
        for i in range(400)
    ]
    df = spark.createDataFrame(rows, "hh_id long, src_file string, x double, `c.d` string")
    got = {(r["src_file"], r["column_name"]): r for r in part_drift(df, {"x"}).collect()}
    assert len(got) == 8
    for name in ("f0", "f1", "f2", "f3"):
        every, mine = (np.array([r[2] for r in rows if r[2] is not None and (all_ or r[1] == name)]) for all_ in (True, False))
        gap = max(abs((mine <= v).mean() - (every <= v).mean()) for v in every) if len(mine) else None
        assert got[name, "x"]["distance"] == (None if gap is None else pytest.approx(gap))
        assert got[name, "x"]["null_share"] == pytest.approx(np.mean([r[2] is None for r in rows if r[1] == name]))
        every, mine = ([r[3] for r in rows if all_ or r[1] == name] for all_ in (True, False))
        half = sum(abs(mine.count(v) / len(mine) - every.count(v) / len(every)) for v in "abc") / 2
        assert got[name, "c.d"]["distance"] == pytest.approx(half)
    one = part_drift(df.withColumn("src_file", F.lit("f")), {"x"}).collect()
    assert [r["distance"] for r in one] == [0.0, 0.0]


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_current_and_replaced_records_hold_every_row(spark, folder, request, tmp_path):
    data_dir = request.getfixturevalue(folder)
    households = spark.read.parquet(f"{data_dir}/consumer_hh.parquet")
    out = deliveries.current_households(spark, data_dir, out_dir=str(tmp_path / "run"))
    current, replaced = (spark.read.parquet(str(tmp_path / "run" / "records" / f"version={v}")) for v in ("current", "replaced"))
    assert current.union(replaced).exceptAll(households).count() == 0
    assert current.count() + replaced.count() == households.count() == out.groupBy().sum("n_rows").first()[0]
    columns = ["hh_id", "src_file", "loc", "F14592"]
    assert current.select(columns).exceptAll(out.select(columns)).count() == 0
    assert out.select("hh_id").distinct().count() == out.count() == current.count()
    listing = spark.read.parquet(f"{data_dir}/export_files.parquet").groupBy(F.col("name").alias("src_file")).agg(F.max("modification_time").alias("t"))
    newer = replaced.join(listing, "src_file").join(out.select("hh_id", "modification_time"), "hh_id")
    assert newer.where("t > modification_time OR modification_time IS NULL").count() == 0


def test_drift_report_covers_files_and_columns(spark, odd_dir):
    households = spark.read.parquet(f"{odd_dir}/consumer_hh.parquet")
    out = deliveries.part_drift_report(spark, odd_dir).collect()
    assert len(out) == households.select("src_file").distinct().count() * (len(households.columns) - 2)
    assert all(r["distance"] is None or 0 <= r["distance"] <= 1 for r in out)
