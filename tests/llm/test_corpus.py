"""Nearest vectors, mixing, secrets, language and quality."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopscope.llm import jobs, language, quality
from shopscope.llm.mixing import mix_documents, mix_sizes
from shopscope.llm.secrets import find_secrets, secret_report
from shopscope.llm.topk import top_k


@pytest.mark.parametrize("scale", [256, 10**9])
def test_top_k_equals_full_sort(spark, scale):
    r = random.Random(4)
    vectors = {i: [r.uniform(-1, 1) for _ in range(5)] for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 340)}
    odd = {900: None, 901: [], 902: [1.0, None, 0.0, 0.0, 0.0], 903: [math.nan] * 5, 904: [1.0, 2.0], None: [1.0] * 5}
    df = spark.createDataFrame([*vectors.items(), *odd.items()], "vec_id long, embedding array<double>").repartition(5)
    df = df.withColumn("score", F.lit("mine"))
    found = top_k(df, df.where("vec_id % 50 = 0"), k=5, scale=scale, block_size=3).collect()
    whole = {i: [math.floor(scale * x) for x in v] for i, v in vectors.items()}
    expected = set()
    for q in range(0, 340, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(x) for x in found} == expected and len(found) == len(expected)


def test_top_k_with_fewer_vectors_than_k(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-3.0])], "vec_id long, embedding array<float>")
    found = top_k(df, df.where("vec_id = 0"), k=5, scale=1).collect()
    assert [tuple(x) for x in found] == [(0, 1, 1, 2), (0, 2, 2, -3)]
    assert top_k(df.limit(0), df.limit(0)).count() == 0


def water_filling(sizes: dict, weights: dict, limit: int) -> dict:
    """Targets by repeated sharing out, one clamped source after another."""
    targets, left = {}, set(sizes)
    while left:
        rest = sum(sizes.values()) - sum(targets.values())
        share = {s: rest * weights[s] / sum(weights[x] for x in left) for s in left}
        full = {s for s in left if share[s] > limit * sizes[s]}
        if not full:
            return targets | share
        targets |= {s: limit * sizes[s] for s in full}
        left -= full
    return targets


def test_mix_comes_near_its_targets(spark):
    r = random.Random(6)
    docs = [(i, " ".join(["w"] * r.randint(0, 80)), r.choice(["a"] * 40 + ["b", "c", "d"] * 5 + ["é", None])) for i in range(4000)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string").withColumn("size", F.lit("mine"))
    rows = mix_sizes(df).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for x in rows:
        sizes[x.source] += x.size
        taken[x.source] += x.taken
        assert 0 <= x.taken <= 3 * x.size
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = water_filling(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, 3)
    for x in rows:
        assert x.target == pytest.approx(targets[x.source]) and x.source_size == sizes[x.source]
    for s in names:
        assert abs(taken[s] - targets[s]) <= 5
    mixed = mix_documents(df)
    assert mixed.columns == df.columns
    words = defaultdict(int)
    for x in mixed.collect():
        words[x.source] += len(x.text.split())
    assert words == taken
    texts = {(i, t) for i, t, _ in docs}
    shortened = [x.source for x in mixed.collect() if (x.doc_id, x.text) not in texts]
    assert len(shortened) == len(set(shortened)), "a source gives at most one document in part"


def test_documents_without_words_come_no_more_often_than_others(spark):
    """A source held at three repetitions, and one without any word."""
    docs = [(i, "w w" if i % 2 else None, "small") for i in range(400)]
    docs += [(1000 + i, "w " * 50, "large") for i in range(400)] + [(2000, "", "blank"), (2001, None, "blank")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    times = Counter(x.doc_id for x in mix_documents(df, weights=(1,), max_epochs=3).collect())
    assert {times[i] for i in range(400)} == {3}
    assert times[2000] == times[2001] == 0


def test_mix_of_odd_documents(odd_documents, no_documents):
    rows = mix_sizes(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert {x.size for x in rows if x.doc_id in (4, 5, 6)} == {0}
    assert mix_sizes(no_documents).count() == mix_documents(no_documents).count() == 0
    assert mix_documents(odd_documents).columns == odd_documents.columns


BASE = [
    ("assign", r"((?ai:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]


def base_spans(text: str) -> str:
    spans = []
    for place, (kind, pattern, group, least) in enumerate(BASE):
        spans += [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return ",".join(s for _, _, s in sorted(spans))


def test_known_secrets_are_found_where_they_are(spark, odd_documents):
    r = random.Random(8)
    bits = ["token", "Secret = ", "api_key:", '"', "password", "=", ":", " ", "é", "\n", "AKIA", "deadbeef", "0123456789abcdef", "ABCDEFGH12345678", "xyz-1", "𝄞"]
    texts = ["".join(r.choices(bits, k=r.randint(1, 14))) for _ in range(400)]  # made up for this test
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(odd_documents.select("doc_id", "text").where("doc_id > 3"))
    for row in secret_report(df).join(df.withColumnRenamed("doc_id", "of"), F.col("doc_id") == F.col("of")).where("doc_id > 9").collect():
        expected = base_spans(row.text)
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest(), row.text
        assert [row.n_assign, row.n_access, row.n_hex] == [expected.count(k) for k in ("assign", "access", "hex")]
        assert ",".join(s for s in row.spans.split(",") if not s.startswith("random")) == expected


def test_random_strings_are_told_from_long_words(spark):
    r = random.Random(9)
    words = ["international", "configuration", "responsibilities", "under_standing", "characterization"]
    rows = [(i, " ".join(r.choices(words, k=60))) for i in range(60)]
    rows += [(100 + i, "token=" + "".join(r.choices("0123456789abcdefghijkLMNOP", k=40))) for i in range(60)]  # made up
    hidden = "".join(r.choices("0123456789abcdefghijkLMNOP", k=40))
    rows += [(200, f"see {hidden} here"), (201, "see internationalconfigurationresponsibilities here")]
    found = {x.doc_id: x.spans for x in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.start, s.end) for s in found[200]] == [(4, 44)] and not found[201]


def test_languages_of_held_out_documents(spark, small_dir, odd_documents, no_documents):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = jobs.identify_languages(spark, small_dir).join(docs, "doc_id").where("held_out").collect()
    assert sum(x.lang == x.lang_pred for x in found) >= 0.97 * len(found)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as file:
        ranks = file.read()
    model = language.learn_languages(odd_documents, ranks)
    rows = language.predict_languages(odd_documents, model).collect()
    assert {x.doc_id for x in rows if x.lang_pred == "und"} == {4, 5, 6} and len(rows) == odd_documents.count()
    nothing = language.learn_languages(no_documents, ranks)
    assert {x.lang_pred for x in language.predict_languages(odd_documents, nothing).collect()} == {"und"}


def test_signs_that_are_no_letters_have_no_language(spark):
    rows = [(i, "the cat and the dog", "en") for i in range(9)] + [(99, "½ ² ① 12", "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    with open(jobs.tokenizer_file("byte_bpe_50k.tiktoken")) as file:
        model = language.learn_languages(docs, file.read())
    assert {x.doc_id for x in language.predict_languages(docs, model).collect() if x.lang_pred == "und"} == {99}


def test_forward_pass_sums_all_segmentations():
    pieces = [b" ", b"a", b"b", b"ab", b" a", b" ab", b"ababababa", b" abababab", b"babababababb"]
    ranks = "\n".join(f"{base64.b64encode(p).decode()} {i}" for i, p in enumerate(pieces))
    chance = dict(zip(sorted(pieces), (0.05, 0.1, 0.1, 0.1, 0.15, 0.1, 0.1, 0.15, 0.15), strict=True))
    model = language.LanguageModel(["x"], ranks, np.array([*chance.values(), 0.0])[:, None])

    def ways(word: bytes) -> float:
        return sum(chance[p] * ways(word[len(p) :]) for p in pieces if word.startswith(p)) if word else 1.0

    words = ["ab", "abab", "b", "abababababab", "abababababbb", "bbbbbbbbbbbb"]
    assert model.log_likelihoods(words)[:, 0] == pytest.approx([math.log(ways(f" {w}".encode())) for w in words])


def test_quality_on_labelled_documents(spark, small_dir, odd_documents, no_documents):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").withColumnRenamed("quality", "label")
    found = jobs.judge_quality(spark, small_dir).join(labels, "doc_id").collect()
    assert sum(x.kept == (x.label == 1) for x in found) >= 0.95 * len(found)
    plain = quality.Classifier()
    rows = quality.document_quality(odd_documents, plain).collect()
    assert len(rows) == odd_documents.count() and all(x.kept for x in rows)
    assert quality.drop_low_quality(odd_documents, plain).columns == odd_documents.columns
    assert quality.document_quality(no_documents, plain).count() == 0


def test_sites_speak_for_documents_without_evidence(spark):
    good, bad = [("g", "x", 4.0)] * 300, [("b", "x", -4.0)] * 300
    few = [("s", "x", -4.0)]
    rows = spark.createDataFrame(good + bad + few, "host string, path string, evidence double")
    sites = {x.host: x.path_quality for x in quality.site_quality(rows).collect()}
    assert sites["g"] > 0.9 and sites["b"] < 0.1 and 0.1 < sites["s"] < 0.6


def test_quality_of_held_out_documents(spark, small_dir):
    """Words alone tell good from bad here, and no judged document taught the classifier."""
    r = random.Random(3)
    common, plain, shouting = ([f"{kind}{i}" for i in range(40)] for kind in ("word", "fact", "offer"))
    rows = [(i, " ".join(r.choices(common, k=30) + r.choices((shouting, plain)[i % 2], k=6)), i % 2) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int").selectExpr("*", "'a' AS source", "'x' AS lang")
    labels = docs.where("doc_id < 400").selectExpr("doc_id", "label AS quality")
    found = quality.document_quality(docs, quality.train_classifier(docs, labels)).where("doc_id >= 400").collect()
    assert sum(x.kept == x.doc_id % 2 for x in found) >= 0.95 * len(found) == 190

    docs, labels = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("documents", "labels"))
    learned = F.crc32(F.col("doc_id").cast("string")) % 3 != 1
    classifier = quality.train_classifier(docs, labels.where(learned))
    rest = labels.where(~learned).withColumnRenamed("quality", "label")
    found = quality.document_quality(docs, classifier).join(rest, "doc_id").collect()
    assert found and sum(x.kept == (x.label == 1) for x in found) >= 0.9 * len(found)


def test_a_document_does_not_speak_for_its_own_site(spark):
    """Judged one by one in plain Python, each without itself."""
    r = random.Random(5)
    rows = [(i, r.choice("aabc"), r.choice(["x", "y", None]), r.gauss(1, 2)) for i in range(80)]
    rows += [(80, "lone", "x", 5.0), (81, "alone", "x", -5.0)]
    docs = spark.createDataFrame(rows, "id long, host string, path string, evidence double")
    sites = quality.site_quality(docs)
    judged, own = quality._with_quality(docs, F.col("evidence"), sites, "host", "path")
    given = sites.first()

    def good(evidence: float, share: float) -> float:
        return 1 / (1 + math.exp(-evidence) * (1 - share) / share)

    for x in judged.collect():
        host = [good(e, given.overall) for i, h, _, e in rows if h == x["host"] and i != x["id"]]
        path = [good(e, given.overall) for i, h, p, e in rows if (h, p) == (x["host"], x["path"]) and i != x["id"]]
        share = (sum(host) + given.host_pull * given.overall) / (len(host) + given.host_pull)
        share = (sum(path) + given.path_pull * share) / (len(path) + given.path_pull)
        assert x[own["quality"]] == pytest.approx(good(x["evidence"], share))
        if x["id"] >= 80:
            assert x[own["path_others"]] == pytest.approx(given.overall)
