"""Phrase mining, filter audits and web archives, against brute-force versions on made-up texts."""

from __future__ import annotations

import glob
import gzip
import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from rosterline.llm import collocations, filter_audit, warc


def phrase_texts() -> list[tuple[str | None, str | None]]:
    """Invented texts with phrases that recur in many places, some only inside longer ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 4))) for _ in range(30)]
    rows = []
    for i in range(300):
        text = ""
        for _ in range(rng.randint(0, 30)):
            text += rng.choice(["New York City ", "new  York\t", "in the long run", *rng.choices(words, k=12)]) + rng.choice([" ", " ", " ", ", ", ".\n", "?!"])
        rows.append((text, rng.choice(["en", "de", None])))
    return rows + [(None, "en"), ("", "en"), (" .,", "xx"), ("solo", "yy"), ("again and again " * 500, "de")]


def slow_phrases(rows, min_count, top):
    counts, totals = Counter(), Counter()
    for text, part in rows:
        part = part or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[part] += len(words)
            counts.update((part, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {g: n for g, n in counts.items() if n >= min_count and len(g[1]) > 1}
    inside = lambda short, long: any(long[i : i + len(short)] == short for i in range(len(long) - len(short) + 1))
    found = {}
    for (part, g), a in frequent.items():
        if any(p == part and len(h) > len(g) and n >= a and inside(g, h) for (p, h), n in frequent.items()):
            continue
        cuts = [(counts[part, g[:k]], counts[part, g[k:]]) for k in range(1, len(g))]
        score, _, l, r = min((1000 * a * totals[part] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        found.setdefault(part, []).append((-score, -a, " ".join(g).encode(), l, r, totals[part]))
    return {(p, i, t.decode(), -a, l, r, n, -s) for p, rows in found.items() for i, (s, a, t, l, r, n) in enumerate(sorted(rows)[:top], 1)}


@pytest.mark.parametrize("top", [2000, 3])
def test_phrases(spark, top):
    rows = phrase_texts()
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, n int").repartition(4)
    want = slow_phrases(rows, 20, top)
    got = [tuple(r) for r in collocations.mine_phrases(docs, min_count=20, top=top).collect()]
    assert len(want) > 5 and set(got) == want and len(got) == len(want)


def test_wrong_bits_change_no_count(spark):
    docs = spark.createDataFrame([(t or "", p or "und") for t, p in phrase_texts()], "text string, part string")
    texts = docs.selectExpr("cast(text AS binary) AS text", "part")
    flows = lambda bits: sorted(map(tuple, collocations.node_flows(collocations.graph_edges(texts, bits, 5), 20).collect()))
    exact = collocations.frequent_bits(texts, 20)
    assert flows(exact) == flows(np.full_like(exact, 255)) != []


def test_long_texts_are_read_in_blocks(monkeypatch):
    texts = [t.encode() for t, _ in phrase_texts() if t]
    batch = {"part": np.array(["a"] * len(texts)), "text": np.array(texts, object)}
    as_lists = {k: type("Column", (), {"to_pylist": v.tolist})() for k, v in batch.items()}
    whole = collocations.read_parts(as_lists)[0]["a"]
    monkeypatch.setattr(collocations, "BYTES_AT_ONCE", 7)
    assert collocations.read_parts(as_lists)[0]["a"].tolist() == whole.tolist()


def fails(text, copied):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": copied,
    }


def test_filter_audit(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices("abcdeéABß", [9, 9, 9, 9, 9, 9, rng.random() * 6, 1, 1], k=5)) for _ in range(n))
    texts = [prose(rng.choice([20, 99, 100, 150])) + rng.choice(["", "", " #", " again" * 40]) for _ in range(150)]
    rows = [(i, rng.choice(texts) if i % 3 else texts[i % 150], rng.choice(["en", "de", "", None])) for i in range(400)]
    rows += [(500, None, "en"), (501, "", "en"), (None, texts[0], "en"), (7, rows[7][1], "fr")]
    labels = [(i, rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 400, 2)]
    marks = {i: (q, t) for i, q, t in labels}
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    judged = [(p or "", fails(t or "", i is not None and i > first[t or ""]), *marks.get(i, (0, 0))) for i, t, p in rows]
    want, credit = {}, Counter()
    for part in {j[0] for j in judged}:
        for order in map("".join, permutations("ABCDE")):
            left = [j for j in judged if j[0] == part]
            everyone = left
            for step, f in enumerate(order, 1):
                gone = [j for j in left if j[1][f]]
                left = [j for j in left if not j[1][f]]
                redundant = sum(j[1][f] for j in everyone) - len(gone)
                unique = sum(j[1][f] and sum(j[1].values()) == 1 for j in everyone)
                credit[part, f] += len(gone)
                want[part, order, step] = (len(left), len(gone), redundant, unique, sum(j[2] for j in gone), sum(j[3] for j in gone))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(3)
    report = filter_audit.audit_filters(docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in report} == {k: (*v, credit[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert len(report) == len(want) == 600 * 4


def test_bits_are_counted_exactly():
    words = np.random.default_rng(4).integers(0, 1 << 32, 10_007, np.uint32)
    assert filter_audit.bit_counts(words).tolist() == [int((words >> np.uint32(b) & 1).sum()) for b in range(32)]
    assert not filter_audit.bit_counts(words[:0]).any()


def test_archives_give_back_every_page(spark, tmp_path):
    # Made-up pages, some of which contain what looks like a record of the archive.
    forged = "x" * 90 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nWARC/1.1\r\n"
    long = forged * 30 + "é" * 700
    pages = {i: "<p>" + "é" * (i * 37 % 2000) for i in range(60)} | {60: None, 61: "", 62: forged, 63: long, 64: long, 65: forged, 9: long, 66: "a" * 999, 67: "a" * 999, 68: "WARC/1.1", 69: "b" * 1000, 70: "b" * 1000}
    rows = [(i, f"http://example.org/{i} \r\nWARC/1.1" if i % 5 else None, None if t is None else t.encode(), "x") for i, t in pages.items()]
    table = spark.createDataFrame(rows, "record_id bigint, uri string, payload binary, value string").repartition(3)
    warc.write_archives(table, f"{tmp_path}/a", chunk_bytes=500)
    data = {i: (t or "").encode() for i, t in pages.items()}
    read = warc.read_archives(spark, f"{tmp_path}/a").collect()
    for i, whole in data.items():
        chunks = sorted((r for r in read if r["record_id"] == str(i)), key=lambda r: r["chunk"])
        last, same = chunks[-1], max(j for j, other in data.items() if other == whole)
        revisit = same != i and len(whole) >= 1000
        assert [r["last"] for r in chunks] == [False] * (len(chunks) - 1) + [True]
        assert (last["payload_bytes"], last["payload_digest"]) == (len(whole), hashlib.sha1(whole).hexdigest())
        assert (last["record_type"], last["refers_to"]) == (("revisit", str(same)) if revisit else ("response", None))
        assert b"".join(r["payload"] for r in chunks) == (b"" if revisit else whole) and max(len(r["payload"]) for r in chunks) <= 500
        assert last["intact"] is (None if revisit else True)
    text = b"".join(gzip.open(f).read() for f in glob.glob(f"{tmp_path}/a/part-*"))
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: ") and text.endswith(b"\r\n\r\n")


def test_odd_archives(spark, tmp_path):
    none = spark.createDataFrame([], "record_id bigint, uri string, payload binary")
    warc.write_archives(none, f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0
    unnamed = spark.createDataFrame([(None, None, b"z" * 2000), (None, None, b"z" * 2000), (3, None, b"z" * 2000), (3, None, b"z" * 2000)], none.schema)
    warc.write_archives(unnamed, f"{tmp_path}/unnamed")
    read = warc.read_archives(spark, f"{tmp_path}/unnamed", payloads=False).select("record_id", "record_type", "payload").collect()
    assert sorted(map(tuple, read)) == [("", "response", None)] * 2 + [("3", "response", None)] * 2
    head = "response\r\nWARC-Record-ID: <a>\r\nWARC-Payload-Digest: sha1:" + "A" * 32 + "\r\nContent-Length: 9\r\n\r\n"
    with pytest.raises(ValueError, match="ends after 4 of 9 bytes"):
        list(warc.chunk_rows([(head + "four").encode()]))
    broken = next(warc.chunk_rows([(head + "nine byte\r\n\r\n").encode()]))
    assert broken["payload"] == b"nine byte" and not broken["intact"]
    with pytest.raises(ValueError, match="doesn't follow"):
        list(warc.chunk_rows([(head.replace("response", "continuation") + "nine byte").encode()]))


def test_no_documents(no_docs, spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert collocations.mine_phrases(no_docs).count() == 0
    assert filter_audit.audit_filters(no_docs, labels).count() == 0
