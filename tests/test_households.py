"""Records of the same household: which is current, what changed between files, and fair predictor strengths."""

import collections

import pandas as pd
import pytest

from hearth.plans.deliveries import current_households, household_change_log
from hearth.plans.predictors import predictor_strength
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def tables(spark, data_root, tmp_path_factory):
    """The tables with nulls and repeated keys; some households are exported once more, with other values."""
    folder = str(tmp_path_factory.mktemp("households"))
    rows = spark.read.parquet(f"{data_root}/odd/consumer_hh.parquet")
    names = [r["src_file"] for r in rows.select("src_file").distinct().orderBy("src_file").collect()]
    again = rows.where("hh_id % 7 = 0").withColumn("src_file", F.lit(names[-1])).withColumn("F14592", F.col("F14592") + F.col("hh_id") % 2)
    rows.union(again).union(again).write.parquet(f"{folder}/consumer_hh.parquet")
    listing = spark.read.parquet(f"{data_root}/odd/export_files.parquet").where(F.col("name") != names[0])
    listing.write.parquet(f"{folder}/export_files.parquet")
    return folder


def as_text(value):
    return None if value is None or value != value else str(value)


def test_change_log_equals_plain_comparison(spark, tables):
    rows = spark.read.parquet(f"{tables}/consumer_hh.parquet")
    written = collections.defaultdict(int)
    for r in spark.read.parquet(f"{tables}/export_files.parquet").collect():
        written[r["name"]] = max(written[r["name"]], r["modification_time"].timestamp())
    held = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in rows.collect():
        held[r["hh_id"]][r["src_file"]].append(r)
    want = {}
    for household, files in held.items():
        order = sorted(files, key=lambda f: (written[f], f))
        for before, after in zip(order, order[1:]):
            for name in set(rows.columns) - {"hh_id", "src_file", "latitude", "longitude"}:
                old, new = (sorted({as_text(r[name]) for r in files[f]}, key=lambda v: (v is None, v or "")) for f in (before, after))
                if old != new:
                    want[household, after, name] = (before, old, new)
    found = household_change_log(spark, tables).collect()
    assert len(want) > 20
    assert {(r["hh_id"], r["src_file"], r["column_name"]): (r["previous_file"], r["old_values"], r["new_values"]) for r in found} == want
    assert len(found) == len(want)


def test_current_and_replaced_records_are_all_records(spark, tables, tmp_path):
    newest = current_households(spark, tables, f"{tmp_path}/out")
    rows = spark.read.parquet(f"{tables}/consumer_hh.parquet")
    written = spark.read.parquet(f"{tmp_path}/out/records")
    assert newest.agg(F.sum("n_rows")).first()[0] == rows.count() == written.count()
    assert written.drop("version").exceptAll(rows).count() == 0
    current = written.where("version = 'current'")
    assert current.count() == current.select("hh_id").distinct().count() == newest.count()
    same = ["hh_id", "src_file", "loc", "F14592"]
    assert current.select(*same).exceptAll(newest.select(*same)).count() == 0


def plain_strength(rows, target, column):
    """Guesses each record from other households' records, one record at a time."""
    labels = pd.get_dummies(rows[target]).astype(float) if rows[target].dtype == object else rows[[target]]
    labels, values = labels.to_numpy(), [None if v is None or v != v else v for v in rows[column]]
    by_value, error = collections.defaultdict(list), 0.0
    for i, value in enumerate(values):
        by_value[value].append(i)
    mean, ids = labels.mean(axis=0), rows["hh_id"].to_list()
    for i, value in enumerate(values):
        others = [j for j in by_value[value] if ids[j] != ids[i]]
        error += ((labels[i] - (labels[others].mean(axis=0) if others else mean)) ** 2).sum()
    base = ((labels - mean) ** 2).sum()
    return len(rows), len(by_value), 1 - error / base if base > 0 else None


def test_predictor_strength_equals_plain_version(spark, tables):
    found = {(r["target"], r["column_name"]): (r["n"], r["n_values"], r["strength"]) for r in predictor_strength(spark, tables).collect()}
    rows = spark.read.parquet(f"{tables}/consumer_hh.parquet")
    assert len(found) == 2 * (len(rows.columns) - 3)
    columns = ["F7504", "F10952", "F9268", "F3464", "F2117", "F2230", "latitude", "F3471", "F3753"]
    spend = F.when(F.trim("F3926").rlike("^[+-]?[0-9]+[.]?[0-9]*$"), F.trim("F3926").try_cast("double"))
    table = rows.select("hh_id", "F14593", spend.alias("F3926"), *columns).toPandas()
    table = table.astype({c: object for c in columns})
    for target in ("F14593", "F3926"):
        known = table[table[target].notna()].reset_index(drop=True)
        for column in columns:
            n, n_values, strength = plain_strength(known, target, column)
            assert found[target, column][:2] == (n, n_values)
            assert found[target, column][2] == pytest.approx(strength, abs=1e-9)
