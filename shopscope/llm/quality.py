"""Document quality from the text and from where it was found.

A classifier trained on labelled documents gives each text its evidence: the log-likelihood
ratio of a good against a bad document. What a site's documents say together is evidence about
the site, and that in turn about each of its documents: hierarchical empirical Bayes.

The corpus as a whole has a share of good documents. A host's share is pulled towards it, and
the share of a path within the host (a section, a language edition) towards the host's. Hosts
and paths with few documents stay near their parent, those with many go by their own. How
strongly to pull is estimated from how much sites really differ. A document's quality is the share of
its path updated by its own evidence. That share comes from the path's other documents alone, so
that no evidence counts twice.

The classifier weighs how a text looks and which words it uses. Each word leans towards good or
bad documents by how many labelled ones of either kind have it; words share a fixed number of
hash buckets. For training, a text's words are judged by labels of the other half of the sample.

Sites are summed up by grouped aggregation over all documents; only the labelled sample that
trains the classifier is bounded, by ``train_docs``.

Defined results: a text without words, or null, has no evidence and gets its path's share;
documents without a host or path form a site of their own; labels that are null teach nothing,
and without labels of both kinds no text has evidence. Repeated rows count each. The only
document of a site gets the share of the level above.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.llm.staging import fresh_name, staged
from shopscope.llm.worker_memory import make_room

_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
_MARK = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,'\"-" for b in range(256)])
#: Words are counted by a hash, so that a model has one size whatever the texts hold.
WORD_BUCKETS = 1 << 14


def word_buckets(words: set[str]) -> list[int]:
    return [zlib.crc32(word.encode()) % WORD_BUCKETS for word in words]


def traits(text: str | None, leanings: np.ndarray) -> list[float]:
    """Numbers that tell prose from junk, the last by its words; zeros for a text without words."""
    words = text.split() if text else []
    if not words:
        return [0.0] * 9
    different = set(words)
    raw = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    lines = [line for line in text.split("\n") if line]
    total = len(words)
    same = sum(a == b for a, b in zip(words, words[1:]))
    return [
        raw[_UPPER].sum() / raw.sum() * 5,
        raw[_DIGIT].sum() / raw.sum() * 5,
        raw[_MARK].sum() / raw.sum() * 5,
        same / total,
        1 - len(set(lines)) / len(lines),
        1 - len(different) / total**0.9,
        min(3.0, raw.sum() / total / 10),
        math.log10(total) / 5,
        float(leanings[word_buckets(different)].mean()),
    ]


def word_leanings(good: np.ndarray, bad: np.ndarray, texts: Sequence[int], doubt: float = 2.0) -> np.ndarray:
    """Log-likelihood ratio of each bucket, from how many good and bad texts have its words.

    ``texts`` are the numbers of good and bad texts. Buckets that few texts have stay near 0, as
    if ``doubt`` more texts had them in equal shares.
    """
    share_good, share_bad = (max(1, n) / max(1, sum(texts)) for n in texts)
    return np.log((good + doubt * share_good) / share_good) - np.log((bad + doubt * share_bad) / share_bad)


@dataclass(frozen=True)
class Classifier:
    """A linear log-likelihood ratio over :func:`traits`."""

    weights: tuple[float, ...] = (0.0,) * 9
    bias: float = 0.0
    leanings: tuple[float, ...] = (0.0,) * WORD_BUCKETS

    def evidence(self, text: Column) -> Column:
        weights, bias, leanings = np.array(self.weights), self.bias, np.array(self.leanings)

        @F.pandas_udf("double")
        def weigh(texts: pd.Series) -> pd.Series:
            make_room()
            rows = np.array([traits(text, leanings) for text in texts]).reshape(-1, len(weights))
            return pd.Series(np.where(rows.any(1), rows @ weights + bias, 0.0))

        return weigh(text)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    train_docs: int = 10_000,
) -> Classifier:
    """Logistic regression on about ``train_docs`` labelled documents, chosen by a hash of the id."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("labelled")).agg(F.max(label_col).cast("double").alias("label"))
    share = min(1.0, train_docs / max(1, known.count()))
    known = staged(known.where(F.pmod(F.xxhash64("labelled"), F.lit(1 << 20)) < share * (1 << 20)), "quality-labels")

    half = F.pmod(F.xxhash64("labelled", F.lit("half")), F.lit(2)).cast("int").alias("half")
    sample = docs.select(id_col, F.col(text_col).alias("text")).join(known, docs[id_col] == known["labelled"])
    sample = staged(sample.select("text", "label", half), "quality-sample")
    texts = np.zeros((2, 2), int)
    for row in sample.groupBy("half", F.col("label").cast("int").alias("label")).count().collect():
        texts[row["half"], row["label"]] = row["count"]
    bad, good = texts.sum(0).tolist()
    if not good or not bad:
        return Classifier()

    @F.pandas_udf("array<int>")
    def buckets(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: list(set(word_buckets(set((text or "").split())))))

    having = np.zeros((2, 2, WORD_BUCKETS))
    found = sample.select("half", F.col("label").cast("int").alias("label"), F.explode(buckets("text")).alias("bucket"))
    for row in found.groupBy("half", "label", "bucket").count().collect():
        having[row["half"], row["label"], row["bucket"]] = row["count"]
    others = [word_leanings(having[1 - h, 1], having[1 - h, 0], texts[1 - h, ::-1].tolist()) for h in (0, 1)]

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series, halves: pd.Series) -> pd.Series:
        make_room()
        return pd.Series([traits(text, others[h]) for text, h in zip(texts, halves, strict=True)])

    rows = staged(sample.select(measure("text", "half").alias("traits"), "label"), "quality-traits")
    fit = LogisticRegression(regParam=1e-4, maxIter=50, featuresCol="vector").fit(
        rows.withColumn("vector", array_to_vector("traits"))
    )
    leanings = word_leanings(having[:, 1].sum(0), having[:, 0].sum(0), (good, bad))
    bias = float(fit.intercept) - math.log(good / bad)
    return Classifier(tuple(fit.coefficients.toArray().tolist()), bias, tuple(leanings.tolist()))


def _pull(groups: DataFrame, share: str, parent: Column) -> float:
    """How many documents the parent's share is worth, from how much the groups differ.

    Groups of one true share would differ by chance alone; what they differ beyond that is the
    real spread, and the smaller it is, the stronger the pull.
    """
    away = F.col("n") * (F.col(share) / F.col("n") - parent) ** 2
    chance = parent * (1 - parent)
    row = groups.agg(F.sum(away), F.sum(chance), F.sum(F.col("n") * chance), F.sum("n")).first()
    if not row[3]:
        return 1.0
    spread = max(0.0, row[0] - row[1]) / row[3]
    return min(1e4, max(1.0, row[2] / row[3] / max(spread, 1e-9) - 1))


def _posterior(evidence: Column, share: Column) -> Column:
    """The chance that a document is good, given its evidence and the share of good ones around it."""
    return 1 / (1 + F.exp(-evidence) * (1 - share) / share)


def _shrunk(good: Column, n: Column, pull: Column, parent: Column) -> Column:
    return (good + pull * parent) / (n + pull)


def site_quality(evidence: DataFrame, start: float = 0.8, rounds: int = 5) -> DataFrame:
    """Each site's ``host_quality`` and ``path_quality`` from ``(host, path, evidence)`` per document.

    The columns after these are what the shares were made of; :func:`_with_quality` takes a
    document out of its own site's with them.
    """
    overall = start
    for _ in range(rounds):
        mean = evidence.agg(F.avg(_posterior(F.col("evidence"), F.lit(overall)))).first()[0]
        overall = min(0.999, max(0.001, start if mean is None else mean))
    posterior = _posterior(F.col("evidence"), F.lit(overall))
    paths = evidence.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(posterior).alias("good"))
    paths = staged(paths, "quality-paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    host_pull = F.lit(_pull(hosts, "good", F.lit(overall)))
    hosts = hosts.select(
        F.col("host").alias("of"),
        _shrunk(F.col("good"), F.col("n"), host_pull, F.lit(overall)).alias("host_quality"),
        F.col("n").alias("host_n"),
        F.col("good").alias("host_good"),
    )
    placed = paths.join(hosts, F.col("host").eqNullSafe(F.col("of"))).drop("of")
    path_pull = F.lit(_pull(placed, "good", F.col("host_quality")))
    path_quality = _shrunk(F.col("good"), F.col("n"), path_pull, F.col("host_quality"))
    sites = placed.select(
        *("host", "path", "host_quality", path_quality.alias("path_quality"), "n", "good", "host_n", "host_good"),
        *(F.lit(overall).alias("overall"), host_pull.alias("host_pull"), path_pull.alias("path_pull")),
    )
    return staged(sites, "quality-sites")


def _with_quality(
    docs: DataFrame, evidence: Column, sites: DataFrame, host_col: str, path_col: str
) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with its evidence, the shares of its sites' other documents and its quality.

    Also returns those columns' names.
    """
    results = ("evidence", "host_others", "path_others", "quality")
    own = {c: fresh_name(docs, f"site_{c}") for c in (*sites.columns, *results)}
    sites = sites.withColumnsRenamed({c: own[c] for c in sites.columns})
    at_site = docs[host_col].eqNullSafe(sites[own["host"]]) & docs[path_col].eqNullSafe(sites[own["path"]])
    judged = docs.withColumn(own["evidence"], evidence).join(sites, at_site)
    of = {name: F.col(column) for name, column in own.items()}
    itself = _posterior(of["evidence"], of["overall"])
    host = _shrunk(of["host_good"] - itself, of["host_n"] - 1, of["host_pull"], of["overall"])
    path = _shrunk(of["good"] - itself, of["n"] - 1, of["path_pull"], of["host_others"])
    judged = judged.withColumn(own["host_others"], host).withColumn(own["path_others"], path)
    return judged.withColumn(own["quality"], _posterior(of["evidence"], of["path_others"])), own


def document_quality(
    docs: DataFrame,
    classifier: Classifier,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    path_col: str = "lang",
    least: float = 0.5,
) -> DataFrame:
    """``id, evidence, host_quality, path_quality, quality, kept`` for every document.

    The qualities of host and path are the shares of good documents among their others.
    """
    found = docs.select(
        F.col(id_col).alias("id"),
        F.col(host_col).alias("host"),
        F.col(path_col).alias("path"),
        classifier.evidence(F.col(text_col)).alias("evidence"),
    )
    found = staged(found, "quality-evidence")
    judged, own = _with_quality(found, F.col("evidence"), site_quality(found), "host", "path")
    return judged.select(
        F.col("id").alias(id_col),
        F.col(own["evidence"]).alias("evidence"),
        F.col(own["host_others"]).alias("host_quality"),
        F.col(own["path_others"]).alias("path_quality"),
        F.col(own["quality"]).alias("quality"),
        (F.col(own["quality"]) >= least).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    classifier: Classifier,
    text_col: str = "text",
    host_col: str = "source",
    path_col: str = "lang",
    least: float = 0.5,
) -> DataFrame:
    """The documents whose quality is at least ``least``, with all their columns."""
    evidence = classifier.evidence(F.col(text_col))
    found = docs.select(F.col(host_col).alias("host"), F.col(path_col).alias("path"), evidence.alias("evidence"))
    sites = site_quality(staged(found, "quality-evidence"))
    judged, own = _with_quality(docs, evidence, sites, host_col, path_col)
    return judged.where(F.col(own["quality"]) >= least).select(*docs.columns)
