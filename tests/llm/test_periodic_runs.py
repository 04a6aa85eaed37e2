"""Periodic runs of words against a version that tries every period, on made-up texts."""

import random

import pytest

from hearth.llm import periodic_runs


def plain_runs(words):
    """(start, length, period) of every run, by comparing all words that lie a period apart."""
    ends = {}
    for period in range(len(words) // 4, 0, -1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + period - start >= max(6, 4 * period):
                    ends[start, i + period] = period
                start = None
    return sorted((start, end - start, period) for (start, end), period in ends.items())


def plain_collapse(words):
    gone = {i for start, length, period in plain_runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_text(draw):
    words = []
    for _ in range(draw.randint(0, 8)):
        part = draw.choices("abcd"[: draw.randint(1, 4)], k=draw.randint(1, 6))
        words += part * draw.choice([1, 1, 3, 4, 7])
    return words


def test_same_runs_as_plain_search(spark):
    draw = random.Random(3)
    texts = {i: made_up_text(draw) for i in range(600)}
    docs = spark.createDataFrame([(i, " \n".join(t)) for i, t in texts.items()], "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert any(len(r["runs"]) > 1 for r in found.values())
    for i, words in texts.items():
        assert [tuple(r) for r in found[i]["runs"]] == plain_runs(words), words
        assert found[i]["collapsed"] == plain_collapse(words)
        assert found[i]["n_words"] == len(words)


@pytest.mark.parametrize(("text", "runs", "collapsed"), [
    (None, [], ""), ("", [], ""), (" \t\n", [], ""), ("no no no no no", [], "no no no no no"),
    ("no no no no no no", [(0, 6, 1)], "no"), ("No no No no no no no", [], "No no No no no no no"),
    ("é a\x0bb a b\ta b a b z", [(1, 8, 2)], "é a b z"), ("x " * 100_000, [(0, 100_000, 1)], "x"),
])
def test_edge_cases(spark, text, runs, collapsed):
    docs = spark.createDataFrame([(1, text, 2), (1, text, 3)], "doc_id long, text string, runs int")
    for row in periodic_runs.collapse_runs(docs).collect():
        assert ([tuple(r) for r in row["runs"]], row["collapsed"]) == (runs, collapsed)


def test_empty_table_and_limits(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.collapse_runs(none).count() == 0
    with pytest.raises(ValueError, match="6 words"):
        periodic_runs.collapse_runs(none, times=2)
