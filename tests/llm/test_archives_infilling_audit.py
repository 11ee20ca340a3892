"""Web archives, fill-in-the-middle texts and the filter audit against plain versions of themselves, on invented rows."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
from base64 import b32encode
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens.llm import filter_audit, infilling, web_archives
from estatelens.sources.workspace import new_work_dir

# Invented texts: marks that archives and cut texts use themselves, wide characters, and one long text.
TEXTS = [
    "", None, "a", "é\U0001f600ß", "line\r\n\r\nWARC/1.1\r\n\r\n", "\r\n", "\r\n\r\n", "\n\r\n\r", "<P>x", "<", "S><M", "x\r\n\r\n\r\n",
    "né " * 4000, "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello", "one two three", "one two three", "one two three",
]


def base32_sha1(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, t, f"http://x.example/ {i}", "other", 7) for i, t in enumerate(TEXTS)]
    rows += [(None, "one two three", None, "other", 7), (14, "one two three", "http://x.example/again", "other", 7)]
    return spark.createDataFrame(rows, "page_id long, html string, url string, size string, first int").repartition(3)


@pytest.mark.parametrize("least_bytes,chunk_bytes", [(0, 1 << 20), (2, 7), (5, 1000)])
def test_archives_give_back_every_payload(spark, pages, least_bytes, chunk_bytes):
    folder = new_work_dir(spark, "archives")
    web_archives.write_archives(pages, folder, least_bytes=least_bytes, chunk_bytes=chunk_bytes)
    payloads, ends = defaultdict(dict), []
    for row in web_archives.read_archives(spark, folder, chunk_bytes=chunk_bytes).collect():
        if row.record_type == "response":
            assert len(row.data) <= chunk_bytes
            if row.record_id != "14":  # stored twice
                assert row.chunk not in payloads[row.record_id]
            payloads[row.record_id][row.chunk] = bytes(row.data)
            so_far = b"".join(payloads[row.record_id][i] for i in range(row.chunk + 1))
            assert (row.payload_bytes, row.payload_digest) == (len(so_far), base32_sha1(so_far))
            assert row.intact is (True if row["last"] else None)
        if row["last"]:
            ends.append((row.record_id, row.payload_bytes, row.payload_digest, row.record_type, row.refers_to))
    rows = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
    want = []
    for number, data in rows:
        smallest = min(i for i, other in rows if i is not None and other == data)
        again = len(data) >= least_bytes and number != smallest
        want.append(("" if number is None else str(number), len(data), base32_sha1(data), "revisit" if again else "response", str(smallest) if again else None))
    assert sorted(ends, key=str) == sorted(want, key=str)
    for number, data in rows:
        if str(number) in payloads:
            assert b"".join(part for _, part in sorted(payloads[str(number)].items())) == data


def test_archives_of_no_pages_are_empty(spark, pages):
    folder = new_work_dir(spark, "archives")
    web_archives.write_archives(pages.limit(0), folder)
    assert web_archives.read_archives(spark, folder).count() == 0


def test_other_archives_are_read_in_pieces_of_any_size():
    # Made up: an archive of another program, with records of other types and a block without HTTP headers.
    archive = (
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 9\r\n\r\nsoftware:\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:5>\r\nContent-Length: 8\r\n\r\na\r\n\r\nbcd\r\n\r\n"
    )
    for size in range(1, len(archive)):
        blocks = (archive[at : at + size] for at in range(0, len(archive), size))
        rows = list(web_archives.archive_chunks(blocks, 3))
        assert [(row[0], row[4], row[5], row[8]) for row in rows] == [
            ("urn:uuid:5", 0, b"a\r\n", False), ("urn:uuid:5", 1, b"\r\nb", False), ("urn:uuid:5", 2, b"cd", True)
        ]
    with pytest.raises(ValueError):
        list(web_archives.archive_chunks(iter([archive[:-20]]), 3))


def plain_infilling(doc_id, text, seed=1, units=None):
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    text = text or ""
    units = list(text) if units is None else units(text)
    first, second = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("unit", [None, r"(?s:\S+\s*|\s+)"])
def test_texts_are_cut_like_plain_python_and_come_back(spark, unit):
    rng = random.Random(3)
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (3, TEXTS[3])]
    rows += [(100 + i, "".join(rng.choice("ab <>PSM\U0001f600é\n") for _ in range(rng.randint(0, 700)))) for i in range(300)]
    docs = spark.createDataFrame([(*r, "old", 5) for r in rows], "doc_id long, text string, form string, n int")
    cut = infilling.fill_in_middle(docs, unit=unit).withColumn("restored", infilling.restored_text("output", "form"))
    got = cut.select("doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output").collect()
    units = None if unit is None else lambda text: re.findall(unit, text)
    assert sorted(map(str, map(tuple, got))) == sorted(str((i, t, *plain_infilling(i, t, units=units))) for i, t in rows)
    assert {row.form for row in got} == {"plain", "psm", "spm"}
    assert cut.where(~F.col("restored").eqNullSafe(F.coalesce("text", F.lit("")))).count() == 0
    assert infilling.fill_in_middle(docs.limit(0), unit=unit).count() == 0


def test_skip_list_finds_every_unit():
    rng = np.random.default_rng(1)
    for count in (0, 1, 15, 16, 17, 256, 257, 5000):
        widths = rng.integers(0, 9, count)
        units = infilling.SkipList(widths)
        assert [units.offset(rank) for rank in range(count + 1)] == np.r_[0, widths.cumsum()].tolist()


def test_sentinels_that_run_into_each_other_are_refused(spark):
    for sentinels in (("ab", "ba", "x"), ("", "b", "c"), ("aa", "b", "c"), ("abc", "b", "x")):
        with pytest.raises(ValueError):
            infilling.fill_in_middle(spark.createDataFrame([], "doc_id long, text string"), sentinels=sentinels)


def plain_audit(docs, labels):
    """Every order applied to every document, one filter at a time."""
    order = lambda i: (docs[i][0] is None, docs[i][0] or 0, i)
    first = {}
    for i in sorted(range(len(docs)), key=order):
        first.setdefault(docs[i][1] or "", i)
    judged = []
    for i, (number, text, source) in enumerate(docs):
        text = text or ""
        words = re.findall("[^\\x20\\x09-\\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": re.search("[#$%&*|]", text) is not None,
            "E": first[text] != i,
        }
        judged.append((source or "", {k for k, v in fails.items() if v}, *labels.get(number, (0, 0))))
    rows = {}
    for part in {x[0] for x in judged}:
        mine = [x for x in judged if x[0] == part]
        for letters in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(letters, 1):
                removed = [x for x in left if letter in x[1]]
                left = [x for x in left if letter not in x[1]]
                failing = sum(letter in x[1] for x in mine)
                rows[part, "".join(letters), step] = [
                    len(left), len(removed), failing - len(removed), sum(x[1] == {letter} for x in mine),
                    sum(x[2] for x in removed), sum(x[3] for x in removed),
                ]
    total = defaultdict(int)
    for (part, letters, step), counts in rows.items():
        total[part, letters[step - 1]] += counts[1]
    return sorted((*key, *counts, total[key[0], key[1][key[2] - 1]]) for key, counts in rows.items())


def test_filter_audit_counts_like_applying_every_order(spark):
    rng = random.Random(9)
    words = ["ab", "cd", "Ef", "\x85", "g\u00a0h", "x#", "é"] + [f"w{i}" for i in range(300)]
    texts = [None, "", " \x0b ", "A" * 50]
    for _ in range(60):
        few = rng.sample(words[:5] if rng.random() < 0.3 else words, 5) + ["ab"] * rng.randint(0, 3)
        pool = few if rng.random() < 0.4 else words[7:] + few
        texts.append(rng.choice(" \n") + " ".join(rng.choice(pool) for _ in range(rng.choice([10, 199, 200, 400]))) + " ")
    docs = [(i, rng.choice(texts), rng.choice(["s1", "s1", "s2", None, ""])) for i in rng.sample(range(1000), 200)]
    docs += [(None, texts[5], "s2"), (None, "only without an id", "s2"), docs[0]]
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i, _, _ in docs[:80]}
    # A document labelled twice counts with the higher labels; a null label is none.
    stated = [(i, *x) for i, x in labels.items()] + [(docs[0][0], 0, 0), (None, 1, 1), (5000, 1, 1), (docs[90][0], None, None)]
    frame = spark.createDataFrame([(*x, "m", 1) for x in docs], "doc_id long, text string, source string, mask string, good int")
    found = filter_audit.audit_filters(frame.repartition(4), spark.createDataFrame(stated, "doc_id long, quality int, toxic int"))
    assert sorted(map(tuple, found.collect())) == plain_audit(docs, labels)
    assert filter_audit.audit_filters(frame.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
