"""Operators that judge or clean documents, against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from issuelake.llm import byte_bpe, decontamination, language, line_dedup, quality, queries, simhash

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, key string, pos string, fp string"


def made(spark, rows):
    """Made-up documents (id, text, lang, source) with further columns whose names clash with inner ones."""
    return spark.createDataFrame([(i, t, lang, s, len(t or ""), "a", "b", "c", "d") for i, t, lang, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [
        (1, None, "en", "a"), (2, "", "en", "b"), (3, " \n\t ", None, None), (4, "one", "en", "a"), (5, "ONE", "de", "b"),
        (6, "a b c d e f g h " * 4, "en", "a"), (7, passage, "en", "a"), (7, passage, "en", "a"), (None, passage + " more", "en", "b"),
        (8, "x" * 50_000, "en", "c"), (9, f"{passage}\n{passage}\n\n{passage}", "fr", "c"), (10, "### $$ |&| <ok> %", "en", None),
    ]
    return made(spark, rows)


def table(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def base_measures(text):
    words = re.findall(WORD, text or "")
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_measures_equal_a_plain_count(spark, docs, odd):
    path = queries.tokenizer_file("piece_bpe_32k.model")
    for df in (docs, table(spark, odd), docs.limit(0)):
        found = quality.judge_texts(df, path)
        got = Counter(tuple(r)[:7] for r in found.select(*found.columns[:6], "base_failed").collect())
        want = Counter((r.doc_id, *base_measures(r.text)) for r in df.collect())
        assert got == want


def test_quality_keeps_good_documents_and_drops_most_junk(spark, data_root):
    verdicts = queries.quality_verdicts(spark, f"{data_root}/sf0.1").join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id")
    kept = {r.quality: r.share for r in verdicts.where("n_words >= 20").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.99 and kept[0] < 0.15


def test_quality_keeps_clean_texts_of_a_rare_language(spark, sf001):
    # Made-up prose in Georgian letters, which the vocabulary covers by bytes.
    draw = random.Random(4)
    letters = [chr(c) for c in range(0x10D0, 0x10F1)]
    words = ["".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(400)]
    rare = made(spark, [(-i, " ".join(draw.choices(words, k=150)), "ka", "a") for i in range(1, 31)])
    common = table(spark, sf001)
    found = quality.judge_texts(common.unionByName(rare.select(common.columns)), queries.tokenizer_file("piece_bpe_32k.model"))
    assert [r.kept for r in found.where("doc_id < 0").collect()] == [True] * 30


def plain_removal(rows, min_sites=5):
    sites, first = defaultdict(set), {}

    def place(i, text, pos):
        digest = xxhash.xxh64_intdigest(text.encode(), 42)
        return i is None, i or 0, digest - (digest >> 63 << 64), pos

    for i, text, site in rows:
        for pos, line in enumerate((text or "").split("\n")):
            if line.strip():
                sites[line.strip()] |= {site} - {None}
                first[line.strip()] = min(first.get(line.strip(), place(i, text, pos)), place(i, text, pos))
    out = []
    for i, text, _ in rows:
        if text is None:
            out.append((i, text))
            continue
        wide = [bool(line.strip()) and len(sites[line.strip()]) >= min_sites for line in text.split("\n")]
        keep = [line for pos, line in enumerate(text.split("\n")) if not wide[pos] or first[line.strip()] == place(i, text, pos)]
        out.append((i, "\n".join(keep)))
    return Counter(out)


def test_boilerplate_leaves_all_but_the_first_text(spark, docs, odd):
    notice = "all rights are reserved"
    shared = [(i, f"own line of text {i}\n{notice}\n{notice}\nfour sites have this {i % 2 and 'one' or 'or that'}", "en", f"s{i}") for i in range(8)]
    shared += [(9, notice, "en", "s0"), (10, None, "en", "s1"), (None, notice, "en", "s2"), (11, "", None, None)]
    shared += [(3, "another text under this id\nwith a clean line\nand one more", "en", "s9"), (None, f"no id either\n{notice}", "en", "s3")]
    for df in (made(spark, shared), docs, table(spark, odd), docs.limit(0)):
        got = line_dedup.remove_boilerplate(df)
        assert got.columns == [*df.columns, "removed_lines"]
        assert Counter((r.doc_id, r.text) for r in got.collect()) == plain_removal([(r.doc_id, r.text, r.source) for r in df.collect()])


def test_short_unspaced_and_indented_boilerplate_is_removed(spark):
    shared = "Share\n版权所有未经许可不得转载\n\tall rights are reserved\r\n\u3000next page\n\n \t"
    df = made(spark, [(i, f"own line {i}\n{shared}", "en", f"s{i}") for i in range(6)])
    got = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(df).collect()}
    assert got == {i: f"own line {i}\n" + ("\n \t" if i else shared) for i in range(6)}


def plain_fingerprint(text):
    words = re.findall(WORD.encode(), re.sub(b"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, docs, sf001):
    for df in (docs, table(spark, sf001), docs.limit(0)):
        rows = df.select("doc_id", "text").collect()
        prints = {r.text: plain_fingerprint(r.text) for r in rows}
        values = sorted(set(prints.values()))
        group = {v: v for v in values}
        for i, a in enumerate(values):
            for b in values[i + 1 :]:
                if (a ^ b).bit_count() <= 2 and group[a] != group[b]:
                    old, new = group[a], group[b]
                    group = {v: new if g == old else g for v, g in group.items()}
        least = defaultdict(list)
        for r in rows:
            least[group[prints[r.text]]] += [r.doc_id] if r.doc_id is not None else []
        want = Counter((r.doc_id, f"{prints[r.text]:016x}", min(least[group[prints[r.text]]], default=None)) for r in rows)
        assert Counter(map(tuple, simhash.near_duplicates(df).collect())) == want


def test_every_close_pair_meets_at_an_anchor(spark):
    import numpy as np

    draw = np.random.default_rng(3)
    values = draw.integers(-(2**63), 2**63, 300)
    near = values ^ np.array([sum(1 << int(b) for b in draw.choice(63, 2, replace=False)) for _ in values])
    nodes = spark.createDataFrame([(int(v),) for v in {*values.tolist(), *near.tolist()}], "fp long")
    got = {tuple(r) for r in simhash.close_pairs(nodes).collect()}
    assert {tuple(sorted(p)) for p in zip(values.tolist(), near.tolist(), strict=True)} <= got


def test_visits_of_fingerprints_are_never_broadcast(spark):
    plan = simhash.close_pairs(spark.range(100).select(F.col("id").alias("fp")))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_of_near_duplicates_are_never_broadcast(spark):
    texts = spark.createDataFrame([(1, "one two three four"), (2, "one two three four"), (3, "five")], "doc_id long, text string")
    found = simhash.near_duplicates(texts)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 3}


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_contamination(docs, items):
    windows = defaultdict(set)
    for item, text in items:
        words = plain_words(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(str(item))
    out = []
    for i, text in docs:
        words, hit, found = plain_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    found |= owners
        out.append((i, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return Counter(out)


def test_contamination_equals_a_plain_search(spark, docs, odd):
    long = " ".join(f"w{i}" for i in range(20, 35))
    items = [(1, long), (2, None), (3, ""), (4, "One"), (5, "w3, W4; w5"), (6, " ".join(["a b c d e f g h"] * 2)), (7, "w1 w2 w3 w4 w5 w6 w7"), (8, long), (8, long)]
    made_items = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, window string")
    cases = [(docs, made_items), (table(spark, odd), spark.read.parquet(f"{odd}/benchmark.parquet")), (docs, made_items.limit(0)), (docs.limit(0), made_items)]
    for df, tests in cases:
        unique = df.dropDuplicates(["doc_id", "text"])
        found = decontamination.contamination(unique, tests)
        got = found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ",").cast("binary"), 256), "contaminated")
        want = plain_contamination([(r.doc_id, r.text) for r in unique.collect()], [(r.item_id, r.text) for r in tests.collect()])
        assert Counter(map(tuple, got.collect())) == want


def test_languages_of_unseen_documents(spark, data_root):
    got = queries.predicted_languages(spark, f"{data_root}/sf0.1").join(table(spark, f"{data_root}/sf0.1").select("doc_id", "lang", "text"), "doc_id")
    unseen = got.where("held_out").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg("score")).first()
    assert unseen[0] > 0.98 and abs(unseen[0] - unseen[1]) < 0.03


def test_a_rare_language_is_learned_beside_common_ones(spark):
    # Made-up languages: each has its own syllables.
    syllables = {"aa": "ba be bi bo", "bb": "ka ke ki ko", "cc": "ma me mi mo", "dd": "ta te ti to", "rare": "zu xu vu wu"}
    draw = random.Random(5)
    rows = []
    for lang, known in syllables.items():
        for _ in range(60 if lang == "rare" else 1_000):
            words = ["".join(draw.choices(known.split(), k=3)) for _ in range(12)]
            rows.append((len(rows), " ".join(words), lang, "a"))
    df = made(spark, rows)
    found = language.identify(df.where("lang = 'rare'"), language.train(df))
    assert {r.lang_pred for r in found.collect()} == {"rare"}


def test_texts_without_letters_have_no_language(spark, docs):
    model = language.train(docs)
    got = [(r.doc_id, r.lang_pred, r.score) for r in language.identify(docs, model).where("doc_id in (1, 2, 3)").collect()]
    assert sorted(got) == [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0)]
    nothing = language.train(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_the_pipeline_keeps_clean_text_once(spark, docs, odd):
    start = table(spark, odd)
    for df in (start, docs.select(start.columns), start.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            df, before = stage(spark, df, odd), df
            assert df.columns == before.columns and df.count() <= before.count()
        assert corpus_pipeline.STAGES[-1][1](spark, df, odd).count() == df.count()


def test_the_pipeline_ends_in_token_ids_that_decode_to_the_texts(spark, docs):
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    decoded = byte_bpe.decode_ids(encoded, queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    assert Counter((r.doc_id, r.decoded.decode()) for r in decoded.collect()) == Counter((r.doc_id, r.text or "") for r in docs.collect())


def test_numbers_are_no_letters(spark, docs):
    model = language.train(docs)
    assert [model.predict(text)[0] for text in ("² ½", "٣ 7 _", "")] == ["und"] * 3
    assert model.predict("½ a")[0] != "und"


def test_held_out_documents_follow_a_plain_checksum(spark, sf001):
    found = queries.predicted_languages(spark, sf001).select("doc_id", "held_out").collect()
    assert {r.held_out for r in found} == {True, False}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
