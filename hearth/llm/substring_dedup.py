"""Removes passages that occur earlier in the corpus, by bytes or by words."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.repeats import Units, without_repeats
from hearth.llm.suffixes import SuffixAutomaton, longest_previous_factor


def _by_suffix_array(codes: np.ndarray, bounds: np.ndarray, key: np.ndarray, length: int) -> np.ndarray:
    texts = len(bounds) - 1
    place = np.arange(len(codes)) + np.repeat(np.arange(texts), np.diff(bounds))
    apart = np.ones(len(codes) + texts, np.int64)  # a one after each text
    apart[place] = np.unique(codes, return_inverse=True)[1] + 2
    starts = np.zeros(len(apart), bool)
    starts[place] = np.arange(len(codes)) + length <= np.repeat(bounds[1:], np.diff(bounds))
    return longest_previous_factor(apart, length, starts)[place] >= length


def _by_automaton(codes: np.ndarray, bounds: np.ndarray, key: np.ndarray, length: int) -> np.ndarray:
    found = np.zeros(len(codes), bool)
    sequence, ends = codes.tolist(), bounds.tolist()
    automaton, of = SuffixAutomaton(), None
    for k, a, b in zip(key.tolist(), ends[:-1], ends[1:], strict=True):
        if k != of:
            automaton, of = SuffixAutomaton(), k
        else:
            for i, matched in enumerate(automaton.matching_statistics(sequence[a:b]), a):
                if matched >= length:
                    found[i - length + 1] = True
        automaton.add(sequence[a:b])
    return found


def remove_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Removes every byte covered by ``length`` bytes that also start earlier.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` (binary, as a cut may
    fall inside a character). The first copy of a passage stays, judged on the
    input. Texts are compared as UTF-8; null and empty texts keep nothing and
    lose nothing. Documents with equal ids and texts count as one. Other columns
    are ignored, and an empty table gives an empty result.
    """
    out = without_repeats(docs, Units(words=False), length, _by_suffix_array)
    return out.withColumnRenamed("n_units", "n_bytes")


def remove_repeated_words(docs: DataFrame, length: int = 20) -> DataFrame:
    """Removes every word covered by ``length`` words that also start earlier.

    Returns ``doc_id, n_words, n_removed, n_spans, kept``: the words that stay,
    joined by single spaces. Null, empty and repeated rows are treated as in
    ``remove_repeated_bytes``.
    """
    out = without_repeats(docs, Units(words=True), length, _by_automaton)
    return out.withColumnRenamed("n_units", "n_words").withColumn("kept", F.col("kept").cast("string"))
