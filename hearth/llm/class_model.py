"""Scores texts with a class-based bigram language model.

    P(word | previous) = share * P(class | previous class) * P(word | class)
                         + (1 - share) * P(word)

The most frequent words are put into classes by exchange clustering: each word
moves to the class that makes the text around it likeliest, until few words
move. Their number grows with the root of the corpus, so that their pairs grow
with the corpus itself. Other words belong to a class by their shape. Word counts
cover the whole corpus. Frequent words are looked up in a table of bounded size on every
executor; counts of the rest are joined, so the vocabulary may grow freely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.storage import stored
from hearth.llm.text import binary_parts, chunks, find_words, word_codes

CLASSES = 64
SHAPES = 8
LOOKED_UP = 1 << 19  # words in the table that every executor holds
#: Clustering stops when fewer than this share of the words' occurrences change class.
FEW_MOVES = 0.01
MOST_ROUNDS = 30
SHARE = 0.95
#: Stands for the end of a text, which is counted as a word.
END = np.uint64(1)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes and shapes of each text's words and its end, and the texts' bounds.

    A shape tells what a word ends in and whether it has letters beyond ASCII.
    """
    starts, ends, bounds = find_words(data, offsets)
    codes = word_codes(data, starts, ends, lower=True)
    wide = np.concatenate([[0], np.cumsum(data >= 0x80)])
    last = data[ends - 1]
    kind = np.select([last == ord("."), last == ord(","), (last < 0x80) & ~_LETTER[last]], [1, 2, 3], 0)
    shapes = 2 * kind + (wide[ends] > wide[starts])
    at = bounds[1:]
    return np.insert(codes, at, END), np.insert(shapes, at, 0), bounds + np.arange(len(bounds))


_LETTER = np.array([chr(i).isalpha() for i in range(256)])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        data, offsets = binary_parts(batch.column("text"))
        for a, b in chunks(offsets):
            codes, shapes, bounds = tokens(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            yield batch.column("doc_id").slice(a, b - a), codes, shapes, bounds


def _summed(parts: Iterator[tuple[np.ndarray, ...]], names: list[str], most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Adds up counts of equal keys, the last array, before they are sent."""
    held: list[tuple[np.ndarray, ...]] = []

    def total() -> pa.RecordBatch:
        keys = [np.concatenate(x) for x in zip(*held, strict=True)]
        order = np.argsort(keys[0], kind="stable")
        first = np.flatnonzero(np.concatenate([[True], np.diff(keys[0][order]) != 0]))
        columns = [k[order][first] for k in keys[:-1]] + [np.add.reduceat(keys[-1][order], first)]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64) if c.dtype != np.uint64 else c.view(np.int64)) for c in columns], names=names)

    for part in parts:
        held.append(part)
        if sum(len(x[0]) for x in held) > most:
            yield total()
            held = []
    if held:
        yield total()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def parts():
        for _, codes, shapes, _ in _texts(batches):
            words, first, n = np.unique(codes, return_index=True, return_counts=True)
            yield words, shapes[first], n

    return _summed(parts(), ["word", "shape", "n"])


@dataclass
class Vocabulary:
    """Known words in order of their codes, with counts and places among the clustered words."""

    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray  # place of a clustered word; -1 for others
    clustered: int

    def find(self, codes: np.ndarray, shapes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each word, -1 if not in the table, and its unit: a clustered word or a shape."""
        at = np.minimum(np.searchsorted(self.words, codes), len(self.words) - 1)
        known = self.words[at] == codes
        units = np.where(known, self.units[at], -1)
        return np.where(known, self.counts[at], -1), np.where(units >= 0, units, self.clustered + shapes)


def _count_pairs(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for _, codes, shapes, bounds in _texts(batches):
                _, units = vocabulary.find(codes, shapes)
                pairs, n = np.unique(_before(units, bounds, vocabulary) * (vocabulary.clustered + SHAPES) + units, return_counts=True)
                yield pairs, n

        return _summed(parts(), ["pair", "n"])

    return run


def _before(units: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """The unit before each one; the end of a text stands before the next."""
    before = np.empty_like(units)
    before[1:] = units[:-1]
    before[bounds[:-1]] = vocabulary.find(np.array([END]), np.zeros(1, np.int64))[1][0]
    return before


def _neighbours(pairs: DataFrame, units: int) -> DataFrame:
    """``unit, left, n_left, right, n_right``: what stands before and after each unit, and how often.

    A list has at most one entry for each unit, however long the corpus.
    """
    first, second = F.floor(F.col("pair") / units).cast("int"), (F.col("pair") % units).cast("int")
    sides = [
        pairs.groupBy(unit.alias("unit")).agg(F.collect_list(F.struct(other.alias("unit"), "n")).alias(side))
        for unit, other, side in ((second, first, "left"), (first, second, "right"))
    ]
    both = sides[0].join(sides[1], "unit", "full")
    columns = [c for side in ("left", "right") for c in (F.col(f"{side}.unit").alias(side), F.col(f"{side}.n").alias(f"n_{side}"))]
    return both.select("unit", *[F.coalesce(c, F.array()).alias(name) for c, name in zip(columns, ("left", "n_left", "right", "n_right"), strict=True)])


def _by_class(batch: pa.RecordBatch, side: str, classes: np.ndarray) -> np.ndarray:
    """How often each unit of a batch has each class on one side."""
    others, many = batch.column(side), CLASSES + SHAPES
    row = np.repeat(np.arange(len(batch)), others.value_lengths().to_numpy())
    cells = row * many + classes[others.flatten().to_numpy()]
    return np.bincount(cells, batch.column(f"n_{side}").flatten().to_numpy(), len(batch) * many).reshape(-1, many)


def _class_pairs(classes: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        follows = np.zeros((CLASSES + SHAPES, CLASSES + SHAPES))
        for batch in batches:
            np.add.at(follows, classes[batch.column("unit").to_numpy()], _by_class(batch, "right", classes))
        some = np.flatnonzero(follows)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(follows.ravel()[some])], names=["cell", "n"])

    return run


def _best_classes(classes: np.ndarray, log_next: np.ndarray, size: np.ndarray):
    """The class in which each unit makes its neighbours likeliest, and how often the unit occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, after = (_by_class(batch, side, classes) for side in ("left", "right"))
            total = before.sum(axis=1)
            gain = after @ log_next.T + before @ log_next - total[:, None] * size
            best = gain[:, :CLASSES].argmax(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("unit"), pa.array(best), pa.array(total)], names=["unit", "best", "n"])

    return run


def cluster(pairs: DataFrame, clustered: int) -> tuple[np.ndarray, np.ndarray]:
    """Class of each unit, and how often each class follows each.

    In every round one half of the words may move, so that neighbours don't change
    places at once. The driver holds one class for each unit and counts of classes.
    """
    many = CLASSES + SHAPES
    neighbours = stored(_neighbours(pairs, clustered + SHAPES), "word_neighbours")
    classes = np.concatenate([np.arange(clustered) % CLASSES, CLASSES + np.arange(SHAPES)])
    moved = [1.0, 1.0]
    for turn in range(MOST_ROUNDS + 1):
        sums = neighbours.select("unit", "right", "n_right").mapInArrow(_class_pairs(classes), "cell long, n double").toArrow()
        follows = np.bincount(sums["cell"].to_numpy(), sums["n"].to_numpy(), many * many).reshape(many, many)
        if turn == MOST_ROUNDS or sum(moved[-2:]) < FEW_MOVES:
            break
        smooth = follows + 0.1
        log_next = np.log(smooth / smooth.sum(axis=1, keepdims=True))
        found = neighbours.mapInArrow(_best_classes(classes, log_next, np.log(smooth.sum(axis=0))), "unit int, best long, n double").toArrow()
        unit, best, n = (found[c].to_numpy() for c in ("unit", "best", "n"))
        moving = (unit < clustered) & ((unit // CLASSES + turn) % 2 == 0) & (classes[unit] != best)
        moved.append(n[moving].sum() / max(n.sum(), 1))
        classes[unit[moving]] = best[moving]
    return classes, follows


@dataclass
class ClassModel:
    vocabulary: Vocabulary
    classes: np.ndarray
    next_class: np.ndarray  # probability of a class after a class
    class_sizes: np.ndarray  # what a word's count is divided by within its class
    total: int  # training words
    distinct: int


def train(docs: DataFrame) -> tuple[ClassModel, DataFrame]:
    """Learns from all of ``docs``; also returns the counts of all words, ``word, shape, n``."""
    texts = docs.select(F.lit(0).alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    counts = stored(
        texts.mapInArrow(_count_words, "word long, shape long, n long").groupBy("word").agg(F.min("shape").alias("shape"), F.sum("n").alias("n")),
        "word_counts",
    )
    top = counts.orderBy(F.desc("n"), "word").limit(LOOKED_UP).toArrow().to_pandas()
    codes = top["word"].to_numpy(np.int64).view(np.uint64)
    clustered = min(len(top) + 1, 1 + int(2 * np.sqrt(counts.agg(F.sum("n")).first()[0] or 0)))
    units = np.where((np.arange(len(top)) < clustered - 1) | (codes == END), np.arange(len(top)), -1)
    units[codes == END] = clustered - 1
    order = np.argsort(codes)
    vocabulary = Vocabulary(codes[order], top["n"].to_numpy(np.int64)[order], units[order], clustered)
    if not len(top):
        vocabulary = Vocabulary(np.array([END]), np.zeros(1, np.int64), np.array([clustered - 1]), clustered)
    pairs = texts.mapInArrow(_count_pairs(vocabulary), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    classes, follows = cluster(stored(pairs, "word_pairs"), clustered)
    overall = (follows.sum(axis=0) + 1) / (follows.sum() + len(follows))
    next_class = (follows + 5 * overall) / (follows.sum(axis=1, keepdims=True) + 5)
    shapes = {r["shape"]: (r["n"], r["words"]) for r in counts.groupBy("shape").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
    sizes = follows.sum(axis=0)
    placed = units >= 0
    for shape in range(SHAPES):
        n, words = shapes.get(shape, (0, 0))
        own = placed & (top["shape"].to_numpy() == shape)
        # a shape also makes room for words never seen, by adding one to each count
        sizes[CLASSES + shape] = (n - top["n"].to_numpy()[own].sum()) + (words - own.sum()) + 1
    total, distinct = sum(n for n, _ in shapes.values()), sum(w for _, w in shapes.values())
    return ClassModel(vocabulary, classes, next_class, np.maximum(sizes, 1), total, distinct), counts


def _score(model: ClassModel):
    """Scores all but the counts of words outside the table, which it lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        room = model.total + model.distinct + 1
        for ids, codes, shapes, bounds in _texts(batches):
            count, units = model.vocabulary.find(codes, shapes)
            own = model.classes[units]
            step = model.next_class[model.classes[_before(units, bounds, model.vocabulary)], own]
            listed = count < 0
            plus_one = np.where(listed, 1, count + 1)
            in_class = np.where(units < model.vocabulary.clustered, count, plus_one) / model.class_sizes[own]
            score = np.log10(SHARE * step * in_class + (1 - SHARE) * plus_one / room)
            text = np.repeat(np.arange(len(ids)), np.diff(bounds))
            sums = [np.bincount(text, x, len(ids)) for x in (~listed & (count > 0), np.log10(plus_one / room), score)]
            rare = np.flatnonzero(listed)
            ends = np.searchsorted(rare, bounds).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    ids, pa.array(np.diff(bounds)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]),
                    pa.ListArray.from_arrays(ends, codes[rare].view(np.int64)),
                ],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"],
            )

    return run


def score(docs: DataFrame, model: ClassModel, counts: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    Scores are log10 probabilities of whole texts; ``base_score`` is that of an
    add-one model of single words. Null and empty texts consist of their end.
    Ids must be unique; other columns are ignored.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = stored(
        texts.mapInArrow(_score(model), f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double, rare array<long>"),
        "text_scores",
    )
    rare = parts.select("doc_id", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    more = rare.groupBy("doc_id").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("gain"))
    gain = F.coalesce("gain", F.lit(0.0))
    return parts.drop("rare").join(more, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"), (F.col("base_score") + gain).alias("base_score"), (F.col("score") + gain).alias("score"),
    )
