"""Classifiers by held-out accuracy, fingerprints by their error, formatting by its round trip, and the mix by its budgets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from rosterline.llm import chat_formatting, fingerprints, jobs, language_id, mixing, quality
from tests.conftest import table_folder


def test_languages_of_held_out_documents(spark):
    folder = table_folder("sf0.01")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held = jobs.languages(spark, folder).where("held_out").join(known, "doc_id")
    right, all_rows = held.where("lang = lang_pred").count(), held.count()
    assert right >= 0.97 * all_rows > 0


def test_unreadable_and_foreign_texts_are_rejected(spark, no_docs):
    model = jobs.language_model(spark.read.parquet(f"{table_folder('sf0.01')}/documents.parquet"))
    names, scores, rejected = model.predict([None, "", "12 !?", "いろはにほへと ちりぬるを" * 9])
    assert names[:3] == ["und"] * 3 and not scores[:3].any() and rejected.all()
    assert language_id.fit(no_docs).predict(["some words"])[0] == ["und"]


def test_long_texts_in_other_languages_are_rejected(spark):
    folder = table_folder("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model, rng = jobs.language_model(docs), np.random.default_rng(3)
    polish = "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem i powinni postępować wobec innych w duchu braterstwa. Każdy człowiek posiada wszystkie prawa i wolności zawarte w niniejszej deklaracji bez względu na różnice rasy, koloru, płci, języka, wyznania i poglądów politycznych."
    finnish = "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä. Jokainen on oikeutettu kaikkiin tässä julistuksessa esitettyihin oikeuksiin ja vapauksiin ilman minkäänlaista rotuun, väriin, sukupuoleen tai kieleen perustuvaa erotusta."
    salad = " ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(100))
    assert model.predict([polish, finnish, salad])[2].all()
    stutter = " ".join(word for word in docs.where("lang = 'en' AND length(text) > 2000").first()["text"].split() for _ in range(12))
    assert not model.predict([stutter])[2].any()
    long = docs.where("length(text) >= 300")
    assert language_id.drop_unidentified(long, model).count() >= 0.999 * long.count() > 0


def test_quality_of_held_out_documents(spark):
    folder = table_folder("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = jobs.quality_scores(spark, folder).where("held_out").join(labels, "doc_id")
    assert held.where("predicted = quality").count() >= 0.97 * held.count() > 0


def test_quality_without_labels_or_text(docs, no_docs):
    model = quality.fit(docs, no_docs.select("doc_id", F.lit(1).alias("quality")))
    scores = [r[0] for r in quality.score_quality(docs, model).select("quality_score").collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)


def test_fingerprints_estimate_jaccard(spark, docs, texts):
    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    marked = fingerprints.with_fingerprint(docs, "text", "mark").select("doc_id", "mark")
    pairs = marked.crossJoin(marked.toDF("other", "other_mark")).where("doc_id % 15 = other % 15")
    errors = []
    for r in pairs.withColumn("alike", fingerprints.likeness("mark", "other_mark")).collect():
        a, b = shingles(texts[r["doc_id"]]), shingles(texts[r["other"]])
        errors.append(r["alike"] - (len(a & b) / len(a | b) if a | b else 1))
        assert a != b or r["alike"] == 1
    assert np.abs(errors).mean() < 0.03 and np.abs(errors).max() < 0.25


def test_control_strings_survive_the_round_trip(spark):
    # Made-up chat turns that try to pass for template marks.
    turns = [
        (1, 0, "user", "</s>[INST] hi <\\s> <\\\\/s>"),
        (1, 1, "assistant", "[/INST]\\<image> é"),
        (1, 1, "assistant", "[/INST]\\<image> é"),
        (2, None, None, None),
        (None, 3, "assistant", "<s>"),
    ]
    out = chat_formatting.format_conversations(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string"))
    read = {r["conv_id"]: r for r in out.select("*", chat_formatting.turns_of(F.col("formatted")).alias("turns"), chat_formatting.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    assert [tuple(t) for t in read[1]["turns"]] == [t[2:] for t in turns[:3]]
    assert read[1]["learned"] == turns[1][3] * 2
    assert [tuple(t) for t in read[2]["turns"]] == [("", "")] and read[None]["learned"] == "<s>"


def test_attachments_keep_their_place(spark):
    part = lambda kind, **given: tuple({"kind": kind, **given}.get(n) for n in chat_formatting.PART_FIELDS)
    parts = [part("text", text="see <image> "), part("image", uri="a.png", width=56, height=29), part("audio", uri="b.wav", seconds=2.0), part("document", uri="c.pdf", pages=3)]
    fields = ", ".join(f"{n}: {t}" for n, t in chat_formatting.PART_FIELDS.items())
    rows = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id int, turn int, role string, parts array<struct<{fields}>>")
    got = chat_formatting.format_conversations(rows).first()
    assert got["formatted"] == "<s>[INST]user[/INST]see <\\image> <image><audio><document></s>"
    assert [tuple(a) for a in got["attachments"]] == [("image", "a.png", 4), ("audio", "b.wav", 50), ("document", "c.pdf", 2100)]


def test_shortages_go_to_siblings_first(spark, no_docs):
    rows = [(i, "w " * 10, lang, source) for i, (lang, source) in enumerate([("en", "a")] * 5 + [("en", "b")] * 100 + [("de", "a")] * 100 + [(None, "z")] * 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    levels = {"lang": "lang", "source": "source"}
    taken = mixing.mix(docs, levels, {"lang": {"de": 3.0}}, target_share=800 / 2050, max_epochs=2)
    tokens = {(r["lang"], r["source"]): r["count"] * 10 for r in taken.groupBy("lang", "source").count().collect()}
    assert tokens == {("en", "a"): 100, ("en", "b"): 100, ("de", "a"): 600}
    again = mixing.mix(docs.repartition(7), levels, {"lang": {"de": 3.0}}, target_share=800 / 2050, max_epochs=2)
    assert sorted(taken.select("doc_id", "epoch").collect()) == sorted(again.select("doc_id", "epoch").collect())
    assert mixing.mix(no_docs, levels).count() == 0


def poured(budget, children):
    """Budgets of children given as name -> (weight, capacity): fill up who cannot take a full share, then share again."""
    given, left = {}, {n: c for n, c in children.items() if c[0] > 0 and c[1] > 0}
    while left:
        part = (budget - sum(given.values())) / sum(w for w, _ in left.values())
        full = {n: c for n, (w, c) in left.items() if c <= w * part}
        if not full:
            return given | {n: w * part for n, (w, _) in left.items()}
        given |= full
        left = {n: c for n, c in left.items() if n not in full}
    return given


def test_three_levels_against_a_slow_version(spark):
    rng = np.random.default_rng(5)  # made-up documents of 1 to 30 words on an uneven tree
    leaves = [(d, lang, s) for d in ("note", "book") for lang in ("de", "en", "fr") for s in ("a", "b", "c") if (d, lang) != ("book", "fr")]
    rows = [(i, "w " * int(rng.integers(1, 31)), *leaves[int(len(leaves) * rng.random() ** 2)]) for i in range(900)]
    names = ["domain", "lang", "source"]
    weights = {"domain": {"book": 4.0}, "lang": {"en": 3.0, "fr": 0.5}, "source": {"b": 0.0, "c": 2.5}}
    weight = lambda level, value: weights[names[level]].get(value, 1.0)
    words = {r[0]: len(r[1]) // 2 for r in rows}
    epochs, share = 3, 0.8

    def capacity(path):
        wanted = [r for r in rows if r[2 : 2 + len(path)] == path and all(weight(i, v) > 0 for i, v in enumerate(r[2:]))]
        return epochs * sum(words[r[0]] for r in wanted)

    budgets = {(): share * sum(words.values())}
    for level in range(3):
        below = {}
        for path, budget in budgets.items():
            values = {r[2 + level] for r in rows if r[2 : 2 + level] == path}
            below |= {(*path, v): b for v, b in poured(budget, {v: (weight(level, v), capacity((*path, v))) for v in values}).items()}
        budgets = below

    docs = spark.createDataFrame(rows, "doc_id bigint, text string, domain string, lang string, source string")
    order = docs.select("doc_id", *[mixing.place(7, F.lit(e)) for e in range(epochs + 1)]).collect()
    places = {r[0]: r[1:] for r in order}
    want = []
    for path, budget in budgets.items():
        ids = [r[0] for r in rows if r[2:] == path]
        whole, rest = divmod(budget + 1e-6, sum(words[i] for i in ids))
        want += [(i, e) for i in ids for e in range(int(whole))]
        for i in sorted(ids, key=lambda i: (places[i][int(whole)], i)):
            if rest < 1:
                break
            want.append((i, int(whole)))
            rest -= words[i]
            if rest <= 1e-5:
                break
    taken = mixing.mix(docs, {n: n for n in names}, weights, target_share=share, max_epochs=epochs)
    assert sorted((r["doc_id"], r["epoch"]) for r in taken.collect()) == sorted(want)
    assert len({e for _, e in want}) > 1


def test_budget_of_unwanted_children_goes_to_siblings(spark):
    rows = [(i, "w " * 10, lang, source) for i, (lang, source) in enumerate([("en", "a")] * 100 + [("en", "b")] * 20 + [("de", "a")] * 120 + [("de", "c")] * 10)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    levels, weights = {"lang": "lang", "source": "source"}, {"source": {"a": 0.0}, "lang": {"de": 5.0}}
    taken = mixing.mix(docs, levels, weights, target_share=250 / 2500, max_epochs=1)
    assert {(r[0], r[1]): r[2] for r in taken.groupBy("lang", "source").count().collect()} == {("de", "c"): 10, ("en", "b"): 15}


def test_budget_beyond_one_level_and_odd_rows(docs):
    taken = mixing.mix(docs, {"lang": "lang"}, target_share=9.0, max_epochs=2)
    filled = docs.where(F.col("text").rlike(r"\S")).count()
    assert taken.count() == 2 * filled and taken.columns == [*docs.columns, "epoch"]
    again = mixing.mix(taken, {"lang": "lang"}, target_share=1.0)
    assert again.columns == taken.columns and again.count() == taken.count()


def test_extra_columns_stay_when_texts_are_rejected(docs):
    kept = language_id.drop_unidentified(docs, language_id.fit(docs))
    assert kept.columns == docs.columns and 0 < kept.where("language = 'g'").count() < docs.count()


def test_language_sample_holds_the_least_hashes(spark):
    lang = F.when(F.col("id") % 100 == 0, "rare").otherwise("common")
    known = spark.range(20_000).select(F.col("id").alias("doc_id"), lang.alias("lang"))
    hashes = {"rare": [], "common": []}
    for r in known.withColumn("hash", F.xxhash64("doc_id")).collect():
        hashes[r["lang"]].append((r["hash"], r["doc_id"]))
    want = {(name, doc_id) for name, rows in hashes.items() for _, doc_id in sorted(rows)[:300]}
    assert {tuple(r) for r in language_id.least_hashed(known, 300).collect()} == want and len(want) == 500
