"""Document fingerprints from closed syncmers, with Spark's own functions only.

The letters are words. Of every run of five words, the four inner pairs are
hashed, and the run is an anchor if its smallest pair is the first or the last.
That depends on nothing outside the run, so a passage has the same anchors
wherever it stands, and an edit changes only those that it touches. A fingerprint
is all anchors in text order, and two are alike as far as they match in order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[^\x20\x09-\x0D]+"
RUN = 5
INNER = 2
_LOW = 0xFFFFFFFF


def _places(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))


def with_anchors(docs: DataFrame, text: str, anchors: str) -> DataFrame:
    """Adds an array of ``place`` (word number from 1) and ``hash`` of each closed syncmer.

    A text without any has one anchor, the whole text, at place 0.
    """
    words, inner = F.col("_words"), F.col("_inner")
    pairs = F.transform(
        _places(F.size(words) - (INNER - 1)), lambda i: F.xxhash64(*(F.get(words, i + (j - 1)) for j in range(INNER)))
    )
    span = RUN - INNER

    def at(i: Column, j: int) -> Column:
        return F.get(inner, i + (j - 1))

    closed = F.filter(
        _places(F.size(inner) - span),
        lambda i: F.least(at(i, 0), at(i, span)) <= F.least(*(at(i, j) for j in range(1, span))),
    )
    found = F.transform(
        closed, lambda i: F.struct(i.alias("place"), F.xxhash64(*(at(i, j) for j in range(0, span + 1))).alias("hash"))
    )
    whole = F.array(F.struct(F.lit(0).alias("place"), F.xxhash64(words).alias("hash")))
    return (
        docs.withColumn("_words", F.regexp_extract_all(F.col(text), F.lit(_WORD), F.lit(0)))
        .withColumn("_inner", pairs)
        .withColumn(anchors, found)
        .withColumn(anchors, F.when(F.size(anchors) > 0, F.col(anchors)).otherwise(whole))
        .drop("_words", "_inner")
    )


def sketch(anchors: str) -> Column:
    """The hashes of all anchors in the order of their places; 31 bits of each."""
    return F.transform(anchors, lambda a: F.shiftrightunsigned(a["hash"], 33).cast("int"))


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), lambda v: then(v)), F.lit(0))


def _places_in_other(a: str, b: str) -> Column:
    """For each hash that both have, in the order of ``a``, its rank among them in ``b``."""

    def ranked(x: str, y: str) -> Column:
        both = F.array_intersect(x, y)
        return F.sort_array(F.transform(both, lambda h, i: F.shiftleft(h.cast("long"), 32).bitwiseOR(i.cast("long"))))

    def low(x: Column) -> Column:
        return x.bitwiseAND(F.lit(_LOW))

    pairs = F.zip_with(ranked(a, b), ranked(b, a), lambda x, y: F.shiftleft(low(x), 32).bitwiseOR(low(y)))
    return F.transform(F.sort_array(pairs), low)


def _longest_in_order(places: Column) -> Column:
    """How many of the distinct places 0 to n - 1 can stay so that the rest rise.

    Stretches of neighbours stay or go together, so few are left to choose from.
    """

    def stretches(all_places: Column) -> Column:
        starts = F.filter(
            F.transform(all_places, lambda p, i: F.struct(p.alias("place"), i.alias("at"))),
            lambda s: (s["at"] == 0) | (F.get(all_places, s["at"] - 1) + 1 != s["place"]),
        )
        return _let(starts, lambda found: F.transform(found, lambda s, i: F.struct(
            s["place"].alias("place"), (F.coalesce(F.get(found, i + 1)["at"], F.size(all_places)) - s["at"]).cast("long").alias("n")
        )))

    def add(chains: Column, stretch: Column) -> Column:
        """Chains by their last stretch; those that end later and hold no more are dropped."""
        before = F.filter(chains, lambda c: c["place"] < stretch["place"])
        longest = F.coalesce(F.array_max(F.transform(before, lambda c: c["n"])), F.lit(0).cast("long")) + stretch["n"]
        return _let(longest, lambda n: F.concat(
            F.filter(chains, lambda c: (c["place"] < stretch["place"]) | (c["n"] > n)),
            F.array(F.struct(stretch["place"].alias("place"), n.alias("n"))),
        ))

    none = F.array().cast("array<struct<place:bigint,n:bigint>>")
    chains = F.aggregate(_let(places, stretches), none, add)
    return F.coalesce(F.array_max(F.transform(chains, lambda c: c["n"])), F.lit(0).cast("long"))


def likeness(a: str, b: str) -> Column:
    """Share of the distinct anchors of two sketches that match in order, 0 to 1; a repeated one counts where it is first."""
    return _longest_in_order(_places_in_other(a, b)) / F.size(F.array_union(a, b))


def as_text(hashes: str) -> Column:
    return F.concat_ws("", F.transform(hashes, lambda h: F.lpad(F.hex(h), 8, "0")))


def fingerprints(texts: DataFrame) -> DataFrame:
    """``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.

    ``texts`` has ``doc_id``, ``text``, another version of it in ``edited``, and in
    ``next`` the sketch of a further text to compare with. Null counts as empty. Texts
    without words share one fingerprint. Repeated rows stay, other columns are ignored,
    and an empty table gives an empty result.
    """
    filled = texts.select("doc_id", *[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "edited")], "next")
    marked = with_anchors(with_anchors(filled, "text", "anchors"), "edited", "edited_anchors")
    sketched = marked.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        sketch("anchors").alias("own"), sketch("edited_anchors").alias("changed"), "next",
    )
    return sketched.select(
        "doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "next").alias("near_next"),
    )
