"""The whole preparation of a corpus, from raw rows to sequences, on made-up documents."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def made_up_rows():
    draw = random.Random(6)
    syllables = {"en": ["the", "ing", "er", "and", "sh", "w"], "fr": ["é", "eau", "oi", "que", "le", "ç"]}

    def prose(lang, n):
        return " ".join("".join(draw.choices(syllables[lang], k=draw.randint(1, 4))) for _ in range(n))

    texts = [(prose(lang, draw.randint(20, 400)), lang) for lang in ["en", "fr"] * 40]
    near = texts[0][0].split()
    near[-1] = "changed"
    texts += [texts[1], texts[1], (" ".join(near), "en"), ("", None), (None, "en"), ("12 34", None)]
    return [(i, text, lang, ["a", "b", None][i % 3]) for i, (text, lang) in enumerate(texts)]


def test_from_raw_rows_to_sequences(spark, tmp_path):
    rows = made_up_rows()
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r["doc_id"] for r in found}
    assert not ids & {83, 84, 85}  # without letters
    assert len(ids & {1, 80, 81}) <= 1 and len(ids & {0, 82}) <= 1  # copies and near copies
    assert len(ids) > 40
    sequences = {}
    for r in found:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048


def test_empty_and_unlabelled_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
    rows = [(1, "some words without a label", None, None), (2, "other words", None, "a")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/unlabelled/documents.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, f"{tmp_path}/unlabelled").collect()} <= {1, 2}
