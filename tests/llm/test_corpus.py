"""The corpus jobs against plain versions of what they compute, on small made-up tables."""

import collections
import hashlib
import random
import re
import time

import numpy as np
import pytest

from hearth.llm import (
    class_model,
    exact_copies,
    html_text,
    language_id,
    mixing,
    near_copies,
    packing,
    queries,
    substring_dedup,
    suffixes,
    syncmers,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _block long, component string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the tests: copies, near copies, a shared passage, nulls and odd ones."""
    draw = random.Random(5)
    syllables = {"en": ["the", "ing", "er", "and", "sh", "w"], "fr": ["é", "eau", "oi", "que", "le", "ç"]}

    def prose(lang, n):
        return " ".join("".join(draw.choices(syllables[lang], k=draw.randint(1, 4))) for _ in range(n))

    shared, texts = prose("en", 60), []
    for i in range(60):
        lang = "fr" if i % 3 == 0 else "en"
        texts.append((prose(lang, draw.choice([3, 40, 300])), lang))
    texts += [(f"{prose('en', 30)} {shared} {prose('en', 30)}", "en") for _ in range(12)]
    long = prose("en", 200).split()
    for i in range(12):
        texts.append((" ".join(long[:i * 9] + ["changed"] + long[i * 9 + 1 :]), "en"))
    texts += [texts[0], texts[0], texts[5], ("a b " * 80, None), ("Ab", None), ("", "en"), (None, None), (None, "fr"), ("12 34 !", "en"), ("\n \t", "en"), ("ends <|endoftext|> here<|endoftext|>", "en")]
    texts.append((prose("fr", 20_000), "fr"))
    return [(i * 3, text, lang, ["a", "b", "b", None][i % 4], 7, 1, "x") for i, (text, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def plain_removal(rows, length, units, join):
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        parts = units(text or "")
        gone = [False] * len(parts)
        for i in range(len(parts) - length + 1):
            window = tuple(parts[i : i + length])
            if window in seen:
                gone[i : i + length] = [True] * length
            seen.add(window)
        out[doc_id] = len(parts), sum(gone), join([p for p, g in zip(parts, gone, strict=True) if not g])
    return out


def test_repeated_bytes(docs, rows):
    want = plain_removal(rows, 100, lambda t: list(t.encode()), bytes)
    found = by_id(substring_dedup.remove_repeated_bytes(docs))
    assert {i: (r["n_bytes"], r["n_removed"], bytes(r["kept"])) for i, r in found.items()} == want


def test_repeated_words(docs, rows):
    want = plain_removal(rows, 20, WORD.findall, " ".join)
    found = by_id(substring_dedup.remove_repeated_words(docs))
    assert {i: (r["n_words"], r["n_removed"], r["kept"]) for i, r in found.items()} == want


def test_longest_previous_factors_and_automaton():
    draw = np.random.default_rng(1)
    for _ in range(100):
        units = draw.integers(1, 4, draw.integers(2, 40)).tolist()
        n = len(units)
        want = [max([0, *(next((k for k in range(n - i) if units[i + k] != units[j + k]), n - i) for j in range(i))]) for i in range(n)]
        assert suffixes.longest_previous_factor(np.array(units), 64).tolist() == want
        automaton, cut = suffixes.SuffixAutomaton(), n // 2
        automaton.add(units[:cut])
        known = {tuple(units[a:b]) for a in range(cut) for b in range(a, cut + 1)} | {()}
        for i, found in enumerate(automaton.matching_statistics(units[cut:]), cut):
            assert found == max(k for k in range(i - cut + 2) if tuple(units[i + 1 - k : i + 1]) in known)


def test_exact_copies(docs, rows):
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    found = by_id(exact_copies.exact_copies(docs))
    assert {i: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for i, r in found.items()} == want
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(map(max, groups.values()))


def test_near_copies(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in sets):
            break
    found = by_id(near_copies.near_copies(docs, words=3, percent=85))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(s), component[i]) for i, s in sets.items()}
    assert near_copies.drop_near_copies(docs).columns == docs.columns


@pytest.mark.parametrize("block", [1024, 64])
def test_near_copies_in_a_crowded_band_are_one_family(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    draw = np.random.default_rng(3)
    # signatures made up for the test: 200 unlike ones and two equal ones, all in one band
    signatures = draw.integers(0, 256, (202, near_copies.SLOTS), np.uint8)
    signatures[150] = signatures[40]
    signed = spark.createDataFrame([(i, bytearray(s), [7]) for i, s in enumerate(signatures)], "doc_id long, signature binary, bands array<long>")
    found = {r["node"]: r["component"] for r in near_copies._families(signed, 0.85).collect()}
    assert {i: c for i, c in found.items() if i in (40, 150) or i != c} == {40: 40, 150: 40}


def test_mixed_rows_keep_their_columns(docs):
    copies = by_id(mixing.mix_sources(docs))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert collections.Counter(r["doc_id"] for r in mixed.collect()) == {i: r["copies"] for i, r in copies.items() if r["copies"]}


def test_mix_meets_targets(docs, rows):
    found = by_id(mixing.mix_sources(docs))
    sizes = {i: len(WORD.findall(text or "")) for i, text, *_ in rows}
    assert {i: r["size"] for i, r in found.items()} == sizes
    taken, sources = collections.Counter(), {r[0]: r[3] for r in rows}
    for i, r in found.items():
        assert 0 <= r["copies"] <= 2
        taken[sources[i]] += r["copies"] * r["size"]
    targets = {sources[i]: (r["target"], r["source_size"]) for i, r in found.items()}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, (target, size) in targets.items():
        assert target <= 2 * size
        assert abs(taken[source] - target) <= max(n for i, n in sizes.items() if sources[i] == source)
    assert found == by_id(mixing.mix_sources(docs.repartition(7)))


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    with open(f"{__import__('os').environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as file:
        tokenizer = Tokenizer.from_str(file.read())
    texts, places = collections.defaultdict(dict), collections.defaultdict(list)
    for r in packing.pack_documents(docs, queries.token_ranks()).collect():
        texts[r["doc_id"]][r["start"]] = np.frombuffer(r["tokens"], "<u4").tolist()
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text, *_ in rows:
        pieces = [texts[doc_id][start] for start in sorted(texts[doc_id])]
        assert sum(pieces, []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(len(p) == 2048 for p in pieces[1:])
    for found in places.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end <= 2048


def test_packing_pairs_large_items():
    bins, _ = packing.pack(np.array([6, 4, 7, 3, 5, 5, 2, 1, 7]), 10)
    assert len(set(bins)) == 4


def test_languages(docs, rows):
    found = by_id(language_id.identify(docs, language_id.train(docs)))
    for doc_id, text, lang, *_ in rows:
        if not any(map(str.isalpha, text or "")):
            assert (found[doc_id]["lang_pred"], found[doc_id]["rejected"]) == ("und", True)
        elif lang and len(text) > 20:
            assert (found[doc_id]["lang_pred"], found[doc_id]["rejected"]) == (lang, False)
        assert 0 <= found[doc_id]["score"] <= 1


def test_limits_come_from_texts_not_learned_from(spark):
    draw = random.Random(4)
    # texts made up for the test, of so many letters that each has groups of its own
    texts = [" ".join("".join(chr(draw.randint(0x4E00, 0x8E00)) for _ in range(3)) for _ in range(40)) for _ in range(120)]
    table = spark.createDataFrame([(i, text, "zh") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    model = language_id.train(table.where("doc_id < 100"))
    assert language_id.identify(table.where("doc_id >= 100"), model).where("rejected").count() == 0


def test_letters_beyond_16_bits_and_missing_labels(spark):
    gothic = "".join(map(chr, range(0x10330, 0x10340)))
    table = spark.createDataFrame([(1, gothic, None), (2, "plain words", None), (3, "12", None), (4, None, None)], "doc_id long, text string, lang string")
    found = by_id(language_id.identify(table, language_id.train(table)))
    assert {i: (r["lang_pred"], r["score"], r["rejected"]) for i, r in found.items()} == {
        1: ("und", 0, False), 2: ("und", 0, False), 3: ("und", 0, True), 4: ("und", 0, True)
    }
    labelled = table.where("doc_id < 3").withColumn("lang", table["doc_id"].cast("string"))
    assert by_id(language_id.identify(table, language_id.train(labelled)))[1]["lang_pred"] == "1"


def test_class_model_beats_single_words(docs, rows):
    model, counts = class_model.train(docs.where("doc_id % 2 = 0"))
    found = by_id(class_model.score(docs, model, counts))
    known = collections.Counter(w for i, t, *_ in rows if i % 2 == 0 for w in [*WORD.findall((t or "").lower()), None])
    total, kinds = sum(known.values()), len(known)
    for doc_id, text, *_ in rows:
        words = [*WORD.findall((text or "").lower()), None]
        r = found[doc_id]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in known for w in words), total)
        assert r["base_score"] == pytest.approx(sum(np.log10((known[w] + 1) / (total + kinds + 1)) for w in words))
    assert sum(r["score"] for r in found.values()) > sum(r["base_score"] for r in found.values())


def compared(texts):
    """Rows of ``doc_id, text, edited, other`` with the sketch of ``other`` to compare with."""
    return syncmers.with_anchors(texts, "other", "anchors").select("doc_id", "text", "edited", syncmers.sketch("anchors").alias("next"))


def test_equal_texts_have_equal_fingerprints(spark, rows):
    texts = [row[1] for row in rows]
    table = spark.createDataFrame([(i, t, texts[i - 1], texts[i - 2] or "") for i, t in enumerate(texts)], "doc_id long, text string, edited string, other string")
    found, prints = by_id(syncmers.fingerprints(compared(table))), collections.defaultdict(set)
    for i, text in enumerate(texts):
        r, edited = found[i], texts[i - 1] or ""
        assert (r["n_chars"], r["edited_sha256"]) == (len(text or ""), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r["near_next"] <= 1 and (r["near_edited"] == 1 or edited != (text or ""))
        prints[text or ""].add(r["fingerprint"])
        prints[edited].add(r["edited_fingerprint"])
    assert all(len(p) == 1 for p in prints.values())


def test_fingerprints_cover_long_texts(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(6_000)]
    edited = [*words[:3_000], "changed", *words[3_001:]]
    moved = words[4_000:] + words[:4_000]
    row = (1, *(" ".join(w) for w in (words, edited, moved)))
    found = syncmers.fingerprints(compared(spark.createDataFrame([row], "doc_id long, text string, edited string, other string"))).first()
    assert found["fingerprint"] != found["edited_fingerprint"]
    assert 0.99 < found["near_edited"] < 1
    assert found["near_next"] == pytest.approx(2 / 3, abs=0.03)


def test_likeness_counts_matches_in_order(spark):
    draw = random.Random(9)
    pairs = [([1, 2, 3, 4], [3, 4, 1, 2]), ([1, 2], [3]), *((draw.sample(range(-20, 20), 25), draw.sample(range(-20, 20), 25)) for _ in range(30))]
    found = spark.createDataFrame(pairs, "a array<int>, b array<int>").select("a", "b", syncmers.likeness("a", "b").alias("near")).collect()
    for a, b, near in found:
        common = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                common[i + 1][j + 1] = common[i][j] + 1 if x == y else max(common[i][j + 1], common[i + 1][j])
        assert near == pytest.approx(common[-1][-1] / len({*a, *b}))


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Top</header><nav><a href=x>Menu</a></nav>
<div class="cookie-notice">We use cookies, really.</div><div id="wrap"><div class="post"><h1>Head &amp; line</h1>
<p>First,  <b>bold</b>\n text<p>Second one, which is long enough, with commas, to count as prose.</p><script>var a = "</p>";</script></div>
<div class="comments"><p>I agree, with this, and that.</p></div></div><aside>More</aside><form><p>Sign up</p></form><footer>End</footer>"""


def test_main_text():
    assert html_text.main_text(PAGE) == "Head & line First, bold text Second one, which is long enough, with commas, to count as prose."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""


@pytest.mark.parametrize("wrapper", [
    'div class="overflow-hidden"', 'div title="The hidden valley"', 'div class="content with-sidebar"',
    'div class="post has-comments"', 'div class="sidebar content"', "form", "div",
])
def test_main_text_inside_marked_containers(wrapper):
    first, second = ("The valley, which few people know, lies between two ranges of hills. " * n for n in (3, 4))
    page = f"<body><{wrapper}><p>{first}</p><p class=ad>Buy now<p>{second}</p></{wrapper.split()[0]}><div class='site-footer'><p>Imprint, terms</p></div>"
    assert html_text.main_text(page) == f"{first.strip()} {second.strip()}"


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize("name", ["comments", "cookie-notice", "comment-list"])
def test_comments_longer_than_the_article_stay_out(wrapper, name):
    article = "The valley, which few people know, lies between two ranges of hills. " * 3
    said = "<p>I went there, last year, and I have to say that I liked it a lot, really.</p>" * 20
    page = f"<body><{wrapper}><p>{article}</p></{wrapper}><div class='{name}'>{said}</div></body>"
    assert html_text.main_text(page) == article.strip()
    assert html_text.main_text(page.replace(f"</{wrapper}><div class='{name}'>{said}</div>", f"<div class='{name}'>{said}</div></{wrapper}>")) == article.strip()


def test_short_sections_stay():
    first = "The valley, which few people know, lies between two ranges of hills. " * 8
    page = f"<body><nav><a href=x>Home</a></nav><section><h2>One</h2><p>{first}</p></section><section><h2>Two</h2><p>It rains.</p></section></body>"
    assert html_text.main_text(page) == f"One {first.strip()} Two It rains."


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<div></p>", "<script ", "</ ", "<a '\"", "<p class=x>"])
def test_long_malformed_pages_take_little_time(piece):
    before = time.process_time()
    html_text.main_text(piece * (500_000 // len(piece)))
    assert time.process_time() - before < 5


def test_skipped_list_items_end_at_the_next():
    prose = "A long item, with commas, that reads like prose and belongs to the text."
    assert html_text.main_text(f"<ul><li class=promo><p>Buy<li>{prose}<li class=promo>Buy</ul><p>{prose}</p>") == f"{prose} {prose}"


def test_empty_tables(docs):
    none = docs.where("false")
    for job in (
        substring_dedup.remove_repeated_bytes, substring_dedup.remove_repeated_words, exact_copies.exact_copies,
        near_copies.near_copies, mixing.mix_sources,
        lambda d: syncmers.fingerprints(compared(d.withColumns({"edited": d["text"], "other": d["text"]}))),
        lambda d: packing.pack_documents(d, queries.token_ranks()), lambda d: class_model.score(d, *class_model.train(d)),
        lambda d: html_text.extract_main_text(d.withColumnRenamed("text", "html")), lambda d: language_id.identify(d, language_id.train(d)),
    ):
        assert job(none).count() == 0
