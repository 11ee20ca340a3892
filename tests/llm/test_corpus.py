"""Each corpus operator against a plain version of itself, on small invented rows.

The rows hold null ids and texts, empty and blank texts, repeated rows, ties,
a text far longer than the rest, and extra columns named like results.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from conftest import sf_dir
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, LongType, StringType, StructField, StructType

from estatelens.llm import chat, decontamination, embeddings, html_text, languages, packing, repeats, sharding, simhash, url_filters

DOCS = "doc_id long, text string, lang string, shard int, n int, key string, items string, start long, bucket long, component string"
WORDS = [a + b for a in ("la", "the", "on", "ß", "or", "é") for b in ("re", "", "ti", "ne", "s")]


def texts() -> list[tuple[int | None, str | None]]:
    """Invented texts."""
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    shared = [say(40) for _ in range(4)]
    rows = [(i, say(rng.randint(0, 60)) + rng.choice(["", ". "]) + rng.choice([*shared, "", ""]) + say(5)) for i in range(60)]
    rows += [(100 + i, rows[i][1]) for i in range(12)]  # copies
    rows += [(200 + i, rows[i][1].replace("the", "THE", 1)) for i in range(12)]  # near copies
    rows += [(300, None), (301, ""), (302, "  \n"), (303, "?!"), (304, "a" * 500), (305, "ab" * 300), (306, say(9000)), (None, shared[0])]
    return [*rows, rows[0], rows[0]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "de", None][(i or 0) % 3], 1, 2, "k", "x", 3, 4, "c") for i, t in texts()]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def groups(count: int, linked) -> list[int]:
    """The smallest member that each of some things reaches by links."""
    group = list(range(count))
    for i in range(count):
        for j in range(i):
            if group[i] != group[j] and linked(i, j):
                low, high = sorted((group[i], group[j]))
                group = [low if x == high else x for x in group]
    return group


def test_contamination(spark, docs, no_docs):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, texts()[0][1]), (2, texts()[5][1]), (10, "lare onti"), (11, "THE"), (12, None), (13, "?"), (None, "orre"), (1, "s s s s")]
    benchmark = spark.createDataFrame([(i, t, 5) for i, t in items], "item_id long, text string, size int")
    windows: dict = {}
    for item, text in items:
        words = split(text)
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[at : at + size]), set()).update([] if item is None else [str(item)])
    want = set()
    for doc, text in texts():
        words, hit, found = split(text), set(), set()
        for window, names in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= names
        want.add((doc, len(words), len(hit), len(found), tuple(sorted(found)), bool(hit)))
    got = decontamination.find_contamination(docs, benchmark).collect()
    assert {(r[0], r[1], r[2], r[3], tuple(r[4]), r[5]) for r in got} == want and len(got) == len(texts())
    assert decontamination.find_contamination(no_docs, benchmark).count() == 0
    assert not decontamination.find_contamination(docs, benchmark.limit(0)).where("contaminated").count()


def test_url_rules(spark):
    rules = [("block", "net", "/"), ("allow", "a.net", "/en/"), ("block", "b.a.net", "/en/x"), ("allow", "é.org", "/"), ("block", "org", "/f")]
    urls = [None, "", "a.net/en/", "http://", "http://NET/", "http://x.net", "https://q.A.net/en/?a=://b.net/", "x://b.a.net/en/x#t", "x://xa.net/en/",
            "x://é.org/f", "x://org/f", "x://org/g", "x://a.net:80/en/", "x://.net/\n/"] * 2
    pages = spark.createDataFrame([(i % 20 or None, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = url_filters.judge_urls(pages, rules).collect()
    want = []
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want.append((i % 20 or None, host, path, *(max(fits)[1:] if fits else (None, "allow"))))
    assert Counter(map(tuple, got)) == Counter(want)
    assert url_filters.judge_urls(pages.limit(0), rules).count() == 0
    assert url_filters.judge_urls(pages, []).where("rule is null").count() == len(urls)


def test_long_hosts_give_few_rule_keys():
    host = "a." * 8000 + "b.org"
    assert url_filters.rule_keys(host, "/f/x", [1, 3], 2) == ["b.org/f/", "b.org/", "org/f/", "org/"]
    assert url_filters.rule_keys("org", "/", [1, 3], 2) == ["org/"]
    assert url_filters.rule_keys("", "/", [1], 2) == []


@pytest.mark.parametrize("vectors", [0, 1, 1000, 50_000, 10**7, 10**10])
def test_planes_follow_the_number_of_vectors(vectors):
    for cosine in (0.8, 0.95, 1.0):
        tables, bits = embeddings.choose_planes(vectors, cosine, 0.002)
        assert 1 <= tables <= embeddings.MOST_TABLES and 1 <= bits <= embeddings.MOST_PLANES
        assert (1 - (1 - np.arccos(cosine) / np.pi) ** bits) ** tables <= 0.002
    assert bits >= min(np.log2(vectors + 1) - 2, embeddings.MOST_PLANES)


def test_near_vectors_meet_in_a_bucket():
    rng = np.random.default_rng(3)
    one, other = rng.standard_normal((2, 4000, 48))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = 0.95 * one + np.sqrt(1 - 0.95**2) * other
    for vectors in (2000, 200_000):
        tables, bits = embeddings.choose_planes(vectors, 0.95, 0.002)
        met = (embeddings.sign_buckets(one, tables, bits) == embeddings.sign_buckets(near, tables, bits)).any(axis=1)
        assert met.mean() > 0.99


def test_simhash_groups(docs, no_docs):
    from xxhash import xxh64_intdigest

    def code(text: str | None) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    rows = sorted(texts(), key=lambda r: (r[0] is None, r[0] or 0))
    codes = [code(t) for _, t in rows]
    group = groups(len(rows), lambda i, j: (codes[i] ^ codes[j]).bit_count() <= 4)
    got = simhash.simhash_groups(docs).collect()
    assert Counter(map(tuple, got)) == Counter((i, f"{c:016x}", rows[g][0]) for (i, _), c, g in zip(rows, codes, group))
    assert simhash.simhash_groups(no_docs).count() == 0


def test_near_codes_in_blocks(spark, monkeypatch):
    """A bucket dealt into many blocks links the same codes."""
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 7)
    rng = random.Random(2)
    codes = sorted({(1 << 40) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(150)})
    links = simhash.near_codes(spark.createDataFrame([(c,) for c in codes], "code long"), 4).collect()
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    found = {frozenset(x) for x in links}
    linked = groups(len(codes), lambda i, j: (codes[i] ^ codes[j]).bit_count() <= 4)
    assert groups(len(codes), lambda i, j: frozenset((codes[i], codes[j])) in found) == linked


def test_page_text():
    page = """<!doctype html><title>no</title><style>.x, #y {display: none}</style><h1>A &amp; B</h1><p>one <b>two</b>three<p hidden>no<p>four<br>five
    <ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul><div class="w x">no</div><table><tr><th>Name<th>No.<tr><td>Long name<td>1</table>
    <pre>  x\n y</pre><div style="visibility:hidden">no<i style="visibility: visible">yes</i></div>1 < 2<script>"</p>"</script><!-- no -->end<a href="no"""
    assert html_text.render(page) == (
        "A & B\n\none twothree\n\nfour\nfive\n\n- a\n- b\n  3. c\n  4. d\n\nName       No.\nLong name  1\n\n  x\n y\n\nyes\n1 < 2end"
    )


def test_content_ends_an_open_head():
    assert html_text.render("<head><title>T</title><p>Hello") == "Hello"
    assert html_text.render("<html><head>\n<meta charset=utf-8><script>no</script> Hi <b>you</b><title>T</title>") == "Hi you"
    assert html_text.render("<head><style>p {}</style><div>a</div><body><p>b") == "a\n\nb"
    assert html_text.render("<head><noscript><img alt=x>no</noscript><title>T</title></head><body>b") == "b"


@pytest.mark.parametrize(
    "sheet, shown",
    [
        (".x {display: none}", False),
        ("@media print { nav, .x { display:none } }", True),
        ("@media (max-width: 600px) { .x { display:none } } p {}", True),
        ("@media screen and (min-width: 40em) { .x { display:none } }", False),
        ("@media (width <= 600px), print { .x { display:none } }", True),
        ("@media not print { .x { display:none }", False),
        ("/* .x { display:none } */ p {}", True),
        (".x { display:none } .x { color: red; display: block }", True),
        (".x { display:none !important } .x { display: block }", False),
        ("#i { display:none } .x { display: block }", False),
        (".x { display:none } .w > .x { display: block }", True),
        (".x { display:none } .v .x, .x:hover { display: block }", False),
        ('@import "a;b"; @font-face { src: url(a;b) } .x { content: "}"; display: none }', False),
    ],
)
def test_style_rules_that_hold_on_a_screen(sheet, shown):
    page = f"<style>{sheet}</style><div class=w><div id=i class='x y'>text</div></div>"
    assert html_text.render(page) == ("text" if shown else "")


def test_styles_of_one_element():
    for style in ("backface-visibility:hidden", "content-visibility:auto", "--display:none", "visibility:inherit", "display:none; display:block"):
        assert html_text.render(f"<p style='{style}'>text") == "text", style
    for style in ("visibility : hidden", "content-visibility:hidden", "color:red;DISPLAY: none", "display:none!important;display:block"):
        assert html_text.render(f"<p style='{style}'>text") == "", style
    assert html_text.render("<style media=print>p {display:none}</style><noscript><style>p {display:none}</style></noscript><p>text") == "text"


def test_cells_stand_under_their_columns():
    page = (
        "<table><tr><th>Home<th colspan=2>Price<th>Agent<tr><td rowspan=2>Flat<td>100<td>200<td>A"
        "<tr><td>300<td>400<td>B<tr><td colspan=3>none<td>C</table>"
    )
    assert html_text.render(page) == (
        "Home  Price     Agent\n"
        "Flat  100  200  A\n"
        "      300  400  B\n"
        "none            C"
    )


def test_wide_cells_are_not_padded():
    story = "word " * 5000
    page = f"<table><tr><td>menu<td>{story}<td>x" + "<tr><td>a<td>b<td>c" * 1000 + "</table>"
    text = html_text.render(page)
    assert text.split("\n")[:4] == ["menu", story.strip(), "x", "a  b  c"]
    assert len(text) < 2 * len(page)
    spans = "<table><tr>" + f"<td>{'y' * 90}" * 1000 + "<tr><td colspan=999>a<td>b" * 1000 + "</table>"
    assert len(html_text.render(spans)) < 12 * len(spans)


def test_style_sheets_hide_by_visibility():
    page = "<style>.v {visibility:hidden} .v b {visibility:visible}</style><p>a<p class=v>hidden <b>shown</b><p class=v style='visibility:visible'>c"
    assert html_text.render(page) == "a\n\nshown\n\nc"


def test_deep_nesting_takes_time_in_proportion():
    started = time.perf_counter()
    assert html_text.render("<p>" + "<b>" * 40_000 + "<i><p>x</i>" * 20_000).split() == ["x"] * 20_000
    assert html_text.render("<div>" * 40_000 + "<p>x").strip() == "x"
    assert time.perf_counter() - started < 20


def test_odd_pages_end_no_job(spark):
    odd = [None, "", "<", "</", "<p", "</table></td><td>x", "<li>" * 3000 + "deep", "<table>" * 300 + "t", "&#x110000;&bogus;", "<a b='", "\0<div>" * 50]
    pages = spark.createDataFrame([(i, x, "t") for i, x in enumerate(odd)], "page_id long, html string, text string")
    got = dict(map(tuple, html_text.extract_text(pages).collect()))
    assert len(got) == len(odd) and got[0] is None and got[1] == "" and got[2] == "<" and got[5] == "x" and "deep" in got[6]


def test_embedding_groups(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(4)
    base = rng.standard_normal((12, 16))
    rows = [(i, (base[i % 12] + rng.standard_normal(16) * (0.05 if i % 3 else 0.5)).tolist()) for i in range(90)]
    rows += [(200 + i, rows[1][1]) for i in range(30)] + [(300, [2 * x for x in rows[2][1]])]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    schema = StructType([StructField("vec_id", LongType()), StructField("embedding", ArrayType(FloatType())), StructField("id", StringType())])
    table = spark.createDataFrame([(i, v, "x") for i, v in [*rows, *((400 + i, v) for i, v in enumerate(odd)), (None, rows[0][1])]], schema)
    values = np.array([v for _, v in rows], np.float32).astype(float)
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    near = values @ values.T >= 0.95
    group = groups(len(rows), lambda i, j: near[i, j])
    want = {(i, int(near[k].sum()) - 1, rows[group[k]][0], group[k] == k) for k, (i, _) in enumerate(rows)}
    want |= {(400 + i, 0, 400 + i, True) for i in range(len(odd))} | {(None, 0, None, True)}
    assert {tuple(r) for r in embeddings.embedding_groups(table).collect()} == want
    assert embeddings.embedding_groups(table.limit(0)).count() == 0


def test_perspectives(spark):
    # Invented chat turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 70, "ann", "Bye"), (1, 3, None, "who?"),
            (2, 0, "system", "alone"), (None, 0, "cy", "x"), (3, None, "di", "late")]
    table = spark.createDataFrame([(*r, "s") for r in rows], "conv_id long, turn long, role string, text string, speaker string")
    got = {(r[0], r[1], r[2]): r for r in chat.rotate_perspectives(table, part_messages=5).collect()}
    assert set(got) == {(1, "ann", 0), (1, "bob", 0), (1, "ann", 1), (1, "bob", 1), (None, "cy", 0), (3, "di", 0)}
    assert got[1, "ann", 0].text == (
        "<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi < |end|><|end|>\n<|user name=bob|>\n<|end|>\n<|user name=bob|>\n<|end|>\n<|user|>\nwho?<|end|>\n"
    )
    learnt = [got[1, "ann", 0].text[a : a + n] for a, n in got[1, "ann", 0].trained]
    assert learnt == ["Hi < |end|><|end|>\n"] and got[1, "bob", 1].trained == []
    assert chat.rotate_perspectives(table.limit(0)).count() == 0


def test_every_message_counts_in_parts_of_bounded_size(spark):
    # Invented chat turns.
    rows = [(None, 0, "ann", "hello")] * 3 + [(None, None, "bob", "ok"), (None, 0, "system", "x"), (2, None, "cy", "ok"), (2, None, "cy", "ok")]
    rows += [(3, 1 if i % 2 else None, "di", f"line {i % 50:02}") for i in range(200)] + [(4, i, "ed", f"{i:03}") for i in range(100)]
    got = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7)).collect()
    said = lambda r: [r["text"][a : a + n].removesuffix(chat.END) for a, n in r["trained"]]
    assert sorted(said(r) for r in got if r["conv_id"] is None) == [["hello"]] * 3 + [["ok"]]
    assert [said(r) for r in got if r["conv_id"] == 2] == [["ok", "ok"]]
    for conv, want in ((3, sorted((t is not None, x) for c, t, _, x in rows if c == 3)), (4, [(0, f"{i:03}") for i in range(100)])):
        parts = sorted((r["part"], said(r)) for r in got if r["conv_id"] == conv)
        assert [x for _, part in parts for x in part] == [x for _, x in want]
        assert [len(part) for _, part in parts] == [min(64, len(want) - at) for at in range(0, len(want), 64)]


def test_later_parts_begin_with_context(spark):
    # Invented chat turns.
    rows = [(1, 0, "system", "Be kind.")] + [(1, i, "ab"[i % 2], f"{i}") for i in range(1, 12)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["part"]: r for r in chat.rotate_perspectives(table, part_messages=5, lead_in=2).where("speaker = 'a'").collect()}
    lines = {part: r["text"].replace(chat.END, "").split("\n")[1:] for part, r in got.items()}
    bodies = {part: [x.split("<|")[0] for x in own] for part, own in lines.items()}
    assert bodies == {0: ["Be kind.", "1", "2", "3", "4"], 1: ["Be kind.", *"3456789"], 2: ["Be kind.", "8", "9", "10", "11"]}
    learnt = {part: [r["text"][a : a + n].removesuffix(chat.END) for a, n in r["trained"]] for part, r in got.items()}
    assert learnt == {0: ["2", "4"], 1: ["6", "8"], 2: ["10"]}


def test_shards(docs, no_docs):
    rows = sharding.assign_shards(docs, 7, virtual_nodes=8).collect()
    size = lambda t: len((t or "").encode()) + 16
    assert Counter((r[0], r[1], r[2]) for r in rows) == Counter((i, size(t), zlib.crc32((t or "").encode())) for i, t in texts())
    counts = Counter(r["shard"] for r in rows)
    assert set(counts) == set(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in rows} == {(s, n) for s in counts for n in range(counts[s])}
    assert sharding.assign_shards(no_docs, 7).count() == 0


def test_packing(docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    want = Counter()
    for doc, text in texts():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.update((doc, n, at, len(ids[at : at + 256]), zlib.crc32(ids[at : at + 256].tobytes())) for n, at in enumerate(range(0, len(ids), 256)))
    rows = packing.pack_documents(docs, path, capacity=256).collect()
    assert Counter(tuple(r[:5]) for r in rows) == want
    ends: dict = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    total = sum(r["length"] for r in rows)
    assert max(ends.values()) <= 256 and len(ends) <= total / 256 + 3
    assert packing.pack_documents(no_docs, path).count() == 0


def test_word_tokenizer_agrees_with_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = packing.WordTokenizer(path, known=500)
    rng = random.Random(1)
    # Invented text with awkward characters.
    parts = list("abAB ..,'\n\t ÉéßİıΣσςñ \x85\x1c!?12中ǅ") + ["'s", "'ll", "<|endoftext|>", "e\u0301", "\u0301"]
    odd = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    for text, whole in zip(odd, words.tokenizer.encode_batch(odd, add_special_tokens=False)):
        assert words.encode(text) == np.array(whole.ids, "<u4").tobytes(), repr(text)


def test_repeats(docs, no_docs):
    seen: dict = {}
    want = set()
    for doc, text in sorted(texts(), key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if seen.setdefault(data[at : at + 100], (doc, at)) != (doc, at):
                gone[at : at + 100] = True
        kept = bytes(b for b, x in zip(data, gone) if not x)
        runs = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        want.add((doc, len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    cut = repeats.remove_repeats(docs, 100)
    assert cut.columns == [*docs.columns, "kept", "n_bytes", "n_removed", "n_spans"]
    got = cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(texts())
    assert repeats.remove_repeats(no_docs, 100).count() == 0


@pytest.mark.parametrize("doc", [None, 7])
def test_texts_that_share_an_id_are_cut_apart(spark, doc):
    rng = random.Random(8)
    say = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    shared = say(150)
    rows = [(doc, shared), (doc, say(200) + shared + say(50)), (doc, say(600)), (doc, say(30) + shared), (9, say(400))]
    cut = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), 100)
    got = {r["text"]: (r["n_removed"], bytes(r["kept"]).decode()) for r in cut.collect()}
    holders = [text for _, text in rows if shared in text]
    whole = [text for text in holders if got[text] == (0, text)]
    assert len(got) == len(rows) and len(whole) == 1
    assert all(got[text] == (150, text.replace(shared, "")) for text in holders if text not in whole)
    assert all(got[text] == (0, text) for _, text in rows if shared not in text)


@pytest.mark.parametrize("size", [40, 99, 130])
def test_common_phrases_are_compared_in_small_groups(spark, monkeypatch, size):
    """The same bytes are cut as in groups without a limit."""
    rng = random.Random(size)
    say = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    phrase, passage = say(size), say(45)
    rows = [(i, say(rng.randint(0, 120)) + (passage if i % 9 == 0 else "") + phrase + (passage if i % 7 == 0 else "") + say(rng.randint(0, 120))) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cut = lambda: sorted(map(tuple, repeats.remove_repeats(docs, 100).select("doc_id", "n_removed", "n_spans", F.sha2("kept", 256)).collect()))
    want = cut()
    assert any(n for _, n, *_ in want)
    monkeypatch.setattr(repeats, "GROUP_ROWS", 4)
    rounds, regroup = [], repeats._regroup
    monkeypatch.setattr(repeats, "_regroup", lambda *args: rounds.append(args) or regroup(*args))
    assert cut() == want and rounds


def test_long_repeats(spark):
    rng = random.Random(6)
    say = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    shared, short = say(700), say(290)
    rows = [(1, say(500) + shared + "1" + short + "1"), (2, "2" + shared + "2" + say(400)), (3, say(350) + "3" + short + "3" + shared)]
    cut = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 300)
    got = {r["doc_id"]: bytes(r["kept"]).decode() for r in cut.collect()}
    assert got == {1: rows[0][1], 2: rows[1][1].replace(shared, ""), 3: rows[2][1].replace(shared, "")}


def test_window_ranks():
    rng = np.random.default_rng(3)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    data[1000:2000] = data[:1000]
    rank = repeats.window_ranks(data, 40)
    text = data.tobytes()
    suffixes = [text[i : i + 40] for i in range(len(text) - 40)]
    order = sorted(range(len(suffixes)), key=lambda i: (suffixes[i], rank[i]))
    for a, b in zip(order, order[1:]):
        assert (rank[a] == rank[b]) == (suffixes[a] == suffixes[b]) and rank[a] <= rank[b]


def test_languages_on_held_out_documents(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet")
    aside = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = languages.train_language_model(docs.where(~aside))
    found = languages.identify_languages(docs.where(aside).withColumn("score", F.lit("x")), model)
    right, score, count = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg("score"), F.count("*")).first()
    assert right > 0.98 and 0.9 < score <= 1 and count > 200


def test_languages_of_odd_texts(docs, no_docs):
    for model in (languages.train_language_model(docs), languages.train_language_model(no_docs)):
        for doc, text, name, score in languages.identify_languages(docs, model).select("doc_id", "text", "lang_pred", "score").collect():
            unknown = not any(c.isalpha() for c in text or "") or not model.languages
            assert (name == "und") == unknown and (score == 0 if unknown else 0 < score <= 1)
    assert languages.identify_languages(no_docs, model).count() == 0


def test_listed_ids_are_dropped_and_rows_without_id_stay(spark, monkeypatch):
    from estatelens.llm import support

    docs = spark.createDataFrame([("a", 1), ("b", None), ("c", 2), ("c", 2)], "text string, doc_id long")
    dropped = spark.createDataFrame([(1,), (1,), (None,)], "doc_id long")
    for size in (support.LIST_BYTES, 0):  # by broadcast and by shuffle
        monkeypatch.setattr(support, "LIST_BYTES", size)
        kept = support.without_ids(docs, dropped)
        assert kept.columns == docs.columns
        assert sorted(r["text"] for r in kept.collect()) == ["b", "c", "c"]


def test_one_more_shard_moves_few_documents(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    before, after = (sharding.assign_shards(docs, n).select("doc_id", F.col("shard").alias(f"of_{n}")) for n in (40, 41))
    both = before.join(after, "doc_id").toPandas()
    for n in (40, 41):
        sizes = both[f"of_{n}"].value_counts()
        assert len(sizes) == n and sizes.max() - sizes.min() <= 1
    assert (both["of_40"] != both["of_41"]).mean() < 0.1
