"""Language identification with a character model for each language.

Each language has an interpolated Kneser-Ney model of four letters, learned
from a bounded sample of labelled texts. All n-grams lie in one sorted array of
64-bit keys with a column of probabilities for each language. A text belongs to
the language that needs the fewest bits a letter. Words are scored once a batch,
however often they occur.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.text import binary_parts, chunks, find_words, word_codes

ORDER = 4
_EDGE = 1  # stands before and after each word
_BITS = np.uint64(16)
_NO_LETTERS = np.uint64(sum(_EDGE << (16 * i) for i in range(ORDER - 1)))
UNKNOWN = "und"
#: Texts that a language needs to spare some of them, and that must be kept aside for a limit of its own.
ENOUGH = 10


@functools.cache
def _letters() -> np.ndarray:
    """Lower-case code of every 16-bit letter, 0 for other characters."""
    chars = map(chr, range(1 << 16))
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in chars], np.uint64)


def _symbols(chars: np.ndarray) -> np.ndarray:
    """16-bit codes of letters, 0 for other characters. Letters above U+FFFF share the codes of no character."""
    symbols = _letters()[np.minimum(chars, 0xFFFF)]
    high = np.flatnonzero(chars > 0xFFFF)
    if len(high):
        kinds, kind = np.unique(chars[high], return_inverse=True)
        codes = [0xE000 + ord(chr(c).lower()[0]) % 0x1900 if chr(c).isalpha() else 0 for c in kinds.tolist()]
        symbols[high] = np.array(codes, np.uint64)[kind]
    return symbols


def letter_grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the grams that end at each letter or word end, and the word of each."""
    sizes = ends - starts
    take = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes + 1)[:-1]]), sizes + 1) + np.arange((sizes + 1).sum())
    spaced = np.append(data, np.uint8(0x20))[np.minimum(take, len(data))]
    spaced[np.cumsum(sizes + 1) - 1] = 0x20
    chars = np.frombuffer(spaced.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    word = np.cumsum(chars == 0x20) - (chars == 0x20)
    symbols = _symbols(chars)
    keep = (symbols > 0) | (chars == 0x20)
    symbols, word = symbols[keep], word[keep]
    ends_word = symbols == 0
    symbols[ends_word] = _EDGE
    key, crossed = symbols.copy(), np.zeros(len(symbols), bool)
    for back in range(1, ORDER):
        before = np.full(len(symbols), _EDGE, np.uint64)
        before[back:] = symbols[:-back]
        crossed[back:] |= word[back:] != word[:-back]
        crossed[:back] = True
        key |= np.where(crossed, np.uint64(_EDGE), before) << np.uint64(16 * back)
    real = ~(ends_word & (key >> _BITS == _NO_LETTERS))
    return key[real], word[real]


@dataclass
class LanguageModel:
    languages: list[str]
    grams: list[np.ndarray]
    costs: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]
    limits: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def costs_of(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits that each language needs for the last letter of each gram."""
        if order == 0:
            return np.full((len(keys), len(self.languages)), 16.0)
        at = _find(self.grams[order - 1], keys)
        out = self.costs[order - 1][at]
        missing = np.flatnonzero(at < 0)
        if len(missing):
            rest = keys[missing]
            context = _find(self.contexts[order - 1], rest >> _BITS)
            more = np.where(context[:, None] >= 0, self.backoffs[order - 1][context], 0)
            out[missing] = more + self.costs_of(_shorter(rest, order), order - 1)
        return out


def _shorter(keys: np.ndarray, order: int) -> np.ndarray:
    return keys & np.uint64((1 << 16 * (order - 1)) - 1)


def _find(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, -1)


def kneser_ney(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    """Fits a model from each language's distinct gram keys and their counts."""
    languages = sorted(counts)
    model = LanguageModel(languages, [], [], [], [])
    tables = []
    for language in languages:
        keys, n = counts[language]
        by_order = {ORDER: (keys, n)}
        for order in range(ORDER - 1, 0, -1):  # shorter grams count the letters seen before them
            by_order[order] = np.unique(_shorter(by_order[order + 1][0], order + 1), return_counts=True)
        tables.append(by_order)
    for order in range(1, ORDER + 1):
        grams = np.unique(np.concatenate([t[order][0] for t in tables]))
        contexts = np.unique(grams >> _BITS)
        seen, left = np.zeros((len(grams), len(languages))), np.ones((len(contexts), len(languages)))
        for i, table in enumerate(tables):
            keys, n = table[order]
            discount = (n == 1).sum() / max(1, (n == 1).sum() + 2 * (n == 2).sum()) or 0.5
            of = np.searchsorted(contexts, keys >> _BITS)
            total = np.bincount(of, n, len(contexts))
            kinds = np.bincount(of, minlength=len(contexts))
            some = total > 0
            left[some, i] = np.minimum(discount, 0.95) * kinds[some] / total[some]
            seen[np.searchsorted(grams, keys), i] = (n - min(discount, 0.95)) / total[of]
        lower = 2.0 ** -model.costs_of(_shorter(grams, order), order - 1)
        share = left[np.searchsorted(contexts, grams >> _BITS)]
        model.grams.append(grams)
        model.costs.append(-np.log2(seen + share * lower))
        model.contexts.append(contexts)
        model.backoffs.append(-np.log2(left))
    return model


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, labels = batch.column("text"), batch.column("lang").to_numpy(zero_copy_only=False)
        data, offsets = binary_parts(texts)
        for a, b in chunks(offsets):
            part, o = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            starts, ends, bounds = find_words(part, o)
            if not len(starts):
                continue
            keys, word = letter_grams(part, starts, ends)
            text = np.searchsorted(bounds, word, side="right") - 1
            for language in set(labels[a:b]):
                key, n = np.unique(keys[labels[a + text] == language], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(key), pa.string()), pa.array(key.view(np.int64)), pa.array(n)], names=["lang", "key", "n"])


def _score(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        many = len(model.languages)
        for batch in batches:
            data, offsets = binary_parts(batch.column("text"))
            for a, b in chunks(offsets):
                part = data[offsets[a] : offsets[b]]
                starts, ends, bounds = find_words(part, offsets[a : b + 1] - offsets[a])
                bits, letters = np.zeros((b - a, many)), np.zeros(b - a)
                if len(starts):
                    _, first, word = np.unique(word_codes(part, starts, ends, lower=True), return_index=True, return_inverse=True)
                    keys, own = letter_grams(part, starts[first], ends[first])
                    text = np.repeat(np.arange(b - a), np.diff(bounds))
                    letters = np.bincount(text, np.bincount(own, minlength=len(first))[word], b - a)
                    costs = model.costs_of(keys) if many else None
                    for i in range(many):
                        bits[:, i] = np.bincount(text, np.bincount(own, costs[:, i], len(first))[word], b - a)
                best = bits.argmin(axis=1) if many else np.zeros(b - a, np.int64)
                cost = bits[np.arange(b - a), best] if many else np.zeros(b - a)
                odds = np.exp2(-np.minimum(bits - cost[:, None], 1000)).sum(axis=1)
                some = letters > 0
                rate = np.divide(cost, letters, out=np.zeros(b - a), where=some)
                limit = model.limits[best] if len(model.limits) else np.full(b - a, np.inf)
                limit = limit * (1 + 2 / np.sqrt(np.maximum(letters, 1)))  # short texts vary more
                names = np.where(some, np.array([*model.languages, UNKNOWN], object)[best], UNKNOWN)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(a, b - a), pa.array(names, pa.string()),
                        pa.array(np.divide(1, odds, out=np.zeros(b - a), where=some & (odds > 0))), pa.array(rate), pa.array(~some | (rate > limit)),
                    ],
                    names=["doc_id", "lang_pred", "score", "bits_per_letter", "rejected"],
                )

    return run


def _scored(docs: DataFrame, model: LanguageModel) -> DataFrame:
    texts = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_score(model), f"doc_id {id_type}, lang_pred string, score double, bits_per_letter double, rejected boolean")


def train(labelled: DataFrame, sample: int = 4000, slack: float = 1.5) -> LanguageModel:
    """Learns from about ``sample`` texts of each ``lang``, whole and chosen by hash.

    A fifth of them is kept aside to learn how many bits a letter of each
    language takes: texts that take ``slack`` times what 99% of those take are
    rejected later. A language with few texts to keep aside takes the highest
    limit of all. Rows without text or label are not used. Without any labelled text
    the model knows no language: all texts are ``und``, and only those without a
    letter are rejected.
    """
    rows = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], [], [], [], [])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample / n))]), F.col("lang"))
    chosen = rows.where(place < share)
    spares = F.col("lang").isin([k for k, n in sizes.items() if n >= ENOUGH])
    aside: Column = spares & (F.pmod(F.xxhash64(F.lit("aside"), "doc_id"), F.lit(5)) == 0)
    grams = chosen.where(~aside).select("lang", F.col("text").cast("binary").alias("text"))
    counts = grams.mapInArrow(_count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    tables = {}
    for language, t in counts.groupby("lang"):
        keys, order = t["key"].to_numpy().view(np.uint64), np.argsort(t["key"].to_numpy().view(np.uint64))
        tables[language] = keys[order], t["n"].to_numpy()[order].astype(float)
    if not tables:
        return LanguageModel([], [], [], [], [])
    model = kneser_ney(tables)
    rates = _scored(chosen.where(aside), model).where("bits_per_letter > 0").groupBy("lang_pred").agg(
        F.percentile_approx("bits_per_letter", 0.99).alias("most"), F.count("*").alias("n")
    ).collect()
    most = max((r["most"] for r in rates), default=16.0)
    usual = {r["lang_pred"]: r["most"] for r in rates if r["n"] >= ENOUGH}
    model.limits = np.array([slack * usual.get(x, most) for x in model.languages])
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, bits_per_letter, rejected`` for every row.

    ``score`` is the probability of the language among those learned. Null
    texts and those without a letter are ``und``, score 0, and rejected. Only
    ``doc_id`` and ``text`` are read; repeated rows get equal results.
    """
    return _scored(docs, model)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` that some language accepts; ids must be unique."""
    rejected = identify(docs, model).where("rejected").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
