"""Operators with one right answer, against brute-force versions on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from rosterline.llm import decontamination, jobs, line_dedup, paragraph_dedup, repeated_substrings, simhash


def groups(items, linked):
    """Least member reachable from each item."""
    root = {i: i for i in items}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in items:
        for b in items:
            if a < b and linked(a, b):
                x, y = top(a), top(b)
                root[max(x, y)] = min(x, y)
    return {i: top(i) for i in items}


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, texts):
    prints = {i: slow_fingerprint(t) for i, t in texts.items()}
    least = groups(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", least[i]) for i, p in prints.items()}
    kept = {r["doc_id"] for r in simhash.keep_one_per_group(docs).collect()}
    assert kept == set(least.values())


def test_gray_index_finds_every_pair():
    import numpy as np

    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 40, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (600, 2), np.uint64)
    codes = np.unique(np.r_[base, base[rng.integers(0, 40, 600)] ^ flips[:, 0] ^ flips[:, 1]])
    node = rng.integers(0, 5, len(codes)) ** 2
    order = np.lexsort((simhash.gray_rank(codes), node))
    codes, node = codes[order], node[order]
    query, entry = simhash.search(simhash.index_levels(codes, node), codes, node, 3)
    near = (np.bitwise_count(codes[:, None] ^ codes[None]) <= 3) & (node[:, None] == node)
    assert sorted(zip(query.tolist(), entry.tolist())) == sorted(map(tuple, np.argwhere(near).tolist()))


def test_shared_lines(docs, texts):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    lines = {i: (t or "").split("\n") for i, t in texts.items()}
    seen = Counter(k for ls in lines.values() for k in {key(line) for line in ls} if k)
    assert max(seen.values()) >= 10
    want = {i: [line for line in ls if seen[key(line)] < 10] for i, ls in lines.items()}
    got = {r["doc_id"]: r["lines_left"] for r in line_dedup.drop_shared_lines(docs).collect()}
    for i, left in want.items():
        assert tuple(got[i]) == ("\n".join(left), len(lines[i]), len(lines[i]) - len(left))


def test_first_of_the_shared_lines_can_stay(docs, texts):
    got = {r["doc_id"]: r["lines_left"]["text"] for r in line_dedup.drop_shared_lines(docs, keep_first=True).collect()}
    assert [i for i, t in got.items() if "shared footer line" in t.lower()] == [0]


def test_texts_of_one_id_lose_their_own_shared_lines(spark):
    own = "\n".join(f"own line {i}" for i in range(10))
    rows = [(i, f"shared\nleft {i}") for i in range(10)] + [(3, own), (3, "own\nshared")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("text_hash", F.lit("kept"))
    left = line_dedup.drop_shared_lines(docs, min_documents=10)
    assert left.columns == ["doc_id", "text", "text_hash", "lines_left"]
    want = [(i, f"left {i}") for i in range(10)] + [(3, own), (3, "own")]
    assert sorted((r["doc_id"], r["lines_left"]["text"]) for r in left.collect()) == sorted(want)


def test_benchmark_passages(spark, docs, texts):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    long = " ".join(texts[0].split()[5:40])
    items = [(1, long), (2, "a B, c"), (3, None), (4, "?"), (5, "é"), (6, " ".join(texts[3].split()[:9]) + " other words follow here"), (1, long), (7, "x " * 12)]
    want = {}
    for i, t in texts.items():
        words, hit, found = split(t), set(), set()
        for item, text in items:
            w = split(text)
            n = min(10, len(w))
            spans = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if n else ()
            starts = [k for k in range(len(words) - n + 1) if tuple(words[k : k + n]) in spans] if spans else []
            hit.update(k + j for k in starts for j in range(n))
            found |= {item} if starts else set()
        want[i] = (len(words), len(hit), found)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = decontamination.find_benchmark_passages(docs, benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], set(r["item_ids"])) for r in rows} == want
    left = {r["doc_id"] for r in decontamination.drop_contaminated(docs, benchmark).collect()}
    assert left == {i for i, w in want.items() if not w[1]}


def test_repeated_substrings(docs, texts):
    seen, want = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        runs = len(re.findall(b"\1+", bytes(gone)))
        want[i] = (bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), runs)
    got = {r["doc_id"]: tuple(r["repeats_cut"]) for r in repeated_substrings.remove_repeats(docs).collect()}
    assert {i: (bytes(g[0]), *g[1:]) for i, g in got.items()} == want


def test_repeated_paragraphs(docs, texts):
    sets = {}
    for i, t in texts.items():
        for k, line in enumerate((t or "").encode().lower().split(b"\n")):
            words = line.split()
            if len(words) >= 16:
                sets[i, k] = {tuple(words[j : j + 5]) for j in range(len(words) - 4)}
    first = groups(sets, lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
    size = Counter(first.values())
    want = {p: (f, size[f], p != f) for p, f in first.items() if size[f] > 1}
    rows = paragraph_dedup.repeated_paragraphs(docs).collect()
    assert want and {(r[0], r[1]): ((r[2], r[3]), r[4], r[5]) for r in rows} == want


def test_passages_in_longer_and_other_lines(spark, tmp_path):
    rng = random.Random(7)  # invented word salad
    words = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    wrapped = lambda w, n: "\n".join(" ".join(w[i : i + n]) for i in range(0, len(w), n))
    rows, copied = [], {}
    for i in range(0, 60, 3):
        passage = words(50)
        before = words(70 + i)
        rows += [(i, " ".join(words(i) + passage + words(80))), (i + 1, " ".join(before + passage + words(90)).upper()), (i + 2, wrapped(words(9) + passage, 11))]
        copied[i + 1] = (len(" ".join(before)) + 1, len(" ".join(before + passage)))
    rows += [(100, " ".join(words(500)))]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.paragraph_clusters(spark, str(tmp_path)).collect()
    assert {(r["first_doc_id"], r["doc_id"]) for r in found if r["removed"]} >= {(i - i % 3, i) for i in range(60) if i % 3}
    assert all(r["first_doc_id"] // 3 == r["doc_id"] // 3 and r["doc_id"] < 60 for r in found)
    for r in found:
        if r["doc_id"] in copied:
            start, end = copied[r["doc_id"]]
            assert start <= r["start"] < r["end"] <= end


def test_empty_and_repeated_rows(spark, docs, no_docs):
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id bigint, text string")
    for run in (
        simhash.near_duplicates,
        line_dedup.drop_shared_lines,
        repeated_substrings.remove_repeats,
        paragraph_dedup.repeated_paragraphs,
        paragraph_dedup.repeated_passages,
        lambda d: decontamination.find_benchmark_passages(d, benchmark),
    ):
        assert run(no_docs).count() == 0
    twice = docs.union(docs.limit(3))
    assert line_dedup.drop_shared_lines(twice).count() == twice.count()
    cut = lambda d: {r["doc_id"]: r["repeats_cut"]["n_removed"] for r in repeated_substrings.remove_repeats(d).collect()}
    assert cut(twice) == cut(docs)
    unnamed = docs.withColumn("doc_id", F.when(F.col("doc_id") != 1, F.col("doc_id")))
    assert simhash.keep_one_per_group(unnamed).where("doc_id is null").count() == 1


def test_long_texts_made_of_benchmark_passages(spark):
    words = [f"w{i * 7919 % 100003}" for i in range(60_000)]  # invented words
    whole, half = " ".join(words), " ".join(words[:30_000]) + " other" * 5000
    texts = spark.createDataFrame([(1, whole), (2, half), (3, "w1 " * 50_000)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(i, " ".join(words[i : i + 1009])) for i in range(0, 60_000, 1000)], "item_id bigint, text string")
    found = decontamination.find_benchmark_passages(texts, benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], len(r["item_ids"])) for r in found} == {
        1: (60_000, 60_000, 60),
        2: (35_000, 30_000, 30),
        3: (50_000, 0, 0),
    }
