"""The n-gram similarity join against a comparison of all pairs, on made-up texts."""

import random

import pytest

from hearth.llm.ngram_join import join_similar


def plain_components(texts, words, percent):
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    component = {i: i for i in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in texts}


def found_components(docs, words, percent):
    rows = join_similar(docs, words, percent).collect()
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}


@pytest.fixture(scope="module")
def texts():
    """Families of near copies around the threshold, a passage that many texts share, and odd ones."""
    draw = random.Random(2)

    def prose(n):
        return ["".join(draw.choices("abcdefgh", k=3)) for _ in range(n)]

    out, shared = [], prose(60)
    for size in (8, 40, 200, 900):
        original = prose(size)
        for _ in range(14):
            copy = list(original)
            for _ in range(draw.randint(0, max(1, size // 30))):
                copy[draw.randrange(len(copy))] = draw.choice(["new", "Other", "x"])
            out.append(copy[: len(copy) - draw.randint(0, size // 12)])
    out += [prose(draw.randint(1, 12)) + shared + prose(draw.randint(1, 12)) for _ in range(60)]
    joined = [" ".join(w) for w in out]
    joined += [joined[3], joined[3].upper(), None, "", " \n", "a b", "A b", "a b c", "b a"]
    return {i * 5: text for i, text in enumerate(joined)}


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_same_components_as_all_pairs(spark, texts, words, percent):
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, component long").repartition(4)
    want = plain_components(texts, words, percent)
    assert len({c for _, c in want.values()}) < len(texts) - 20
    assert found_components(docs, words, percent) == want


def test_links_only_with_the_original(spark):
    """Copies that each change other words are similar to the original, but not to each other."""
    original = [f"w{i}" for i in range(400)]
    rows = [(0, " ".join(original))]
    for i in range(1, 40):
        copy = list(original)
        for k in range(i, 400, 50):
            copy[k] = f"x{i}"
        rows.append((i, " ".join(copy)))
    want = plain_components(dict(rows), 4, 85)
    assert found_components(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85) == want


def test_repeated_rows_are_one_document(spark):
    long = [f"w{i}" for i in range(100)]
    texts = {4: " ".join(long), 7: " ".join([*long[:-1], "changed"]), 9: "other words stand here"}
    docs = spark.createDataFrame([*texts.items()] * 3, "doc_id long, text string")
    assert docs.count() == join_similar(docs, 4, 85).count()
    assert found_components(docs, 4, 85) == plain_components(texts, 4, 85)


def test_empty_table(spark):
    assert join_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0
