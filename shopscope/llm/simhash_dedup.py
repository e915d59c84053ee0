"""Near-duplicate groups by SimHash fingerprints within a few differing bits.

A document's fingerprint has one bit per bit position of its shingles' hashes: 1 where more
than half of the hashes have it. Documents whose fingerprints differ in at most
``max_distance`` bits are linked, and linked documents form a group.

Links are found by the generalised pigeonhole principle. The 64 bits are split into parts,
correlated bits together, and part ``i`` gets a threshold ``t_i``. Where the thresholds sum to
``max_distance - parts + 1``, two fingerprints within the distance agree on some part up to its
threshold. Dynamic programming picks the thresholds with the fewest expected candidates. Only
fingerprints that meet in a part are compared.

Fingerprints are first reduced to distinct ones, so a text with a million copies counts once.
A part's value that many distinct fingerprints share, as a large family of near copies does,
would still give a quadratic number of pairs. Its members are linked through the points half way
between them instead: each lists the values within half the distance of itself, and those that
list the same value are linked to the smallest of them. That finds the same groups with a
fixed number of rows per fingerprint.

Defined results: a document without words has fingerprint 0 and is linked like any other; a
text shorter than a shingle is hashed whole; null texts count as empty; the group's id is its
smallest document id. Repeated rows get one result each. Other columns are passed through.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.llm.components import connected_components
from shopscope.llm.staging import only_chosen, staged
from shopscope.llm.worker_memory import make_room

BITS = 64
#: Shingles hashed at a time, which bounds memory for very long texts.
CHUNK = 50_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of ``text``, repeats included."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, runs, CHUNK):
        part = words[at : min(at + CHUNK, runs) + shingle - 1]
        grams = map(b" ".join, zip(*[part[i:] for i in range(shingle)])) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(gram, 42) for gram in grams], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > runs, bitorder="little").view(np.uint64)[0])


def _content(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, content, print)`` per document: the text's MD5 and the 64 bits as a signed number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room()
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            columns = [batch.column(0), batch.column(2), pa.array(prints)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "content", "print"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(id_col, text_col, _content(F.col(text_col)))
    return rows.mapInArrow(run, f"id {kind}, content string, print long")


def bit_agreement(prints: DataFrame) -> np.ndarray:
    """For each pair of bits, the number of fingerprints that have both; a bit with itself: that have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
        first, second = np.indices(both.shape)
        columns = [pa.array(x.ravel().astype(np.int64)) for x in (first, second, both)]
        yield pa.RecordBatch.from_arrays(columns, ["first", "second", "both"])

    sums = prints.select("print").mapInArrow(run, "first long, second long, both long")
    table = np.zeros((BITS, BITS))
    for row in sums.groupBy("first", "second").agg(F.sum("both").alias("both")).collect():
        table[row["first"], row["second"]] = row["both"]
    return table


def correlated_parts(both: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` of nearly equal size, each bit with those it goes along with."""
    share = both / max(1, total)
    ones = share.diagonal()
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-12))
    related = np.abs((share - np.outer(ones, ones)) / np.outer(spread, spread))
    left, groups = set(range(BITS)), []
    for i in range(parts):
        size = len(left) // (parts - i)
        group = [max(left, key=lambda bit: (related[bit, sorted(left)].sum(), -bit))]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda bit: (related[bit, group].sum(), -bit)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: list[list[float]], total: int) -> list[int]:
    """Thresholds from -1 up that sum to ``total`` at the least cost.

    ``costs[i][t + 1]`` is the expected number of candidates of part ``i`` at threshold ``t``;
    -1 leaves a part out.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for so_far, (cost, chosen) in best.items():
            for t, more in enumerate(options, -1):
                step[so_far + t] = min(step.get(so_far + t, (float("inf"), [])), (cost + more, [*chosen, t]))
        best = step
    return best[total][1]


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << bit for bit in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits: list[int] | range, most: int) -> list[tuple[int, int]]:
    """``(mask, number of bits)`` of every choice of up to ``most`` of ``bits``."""
    return [(_mask(chosen), n) for n in range(most + 1) for chosen in combinations(bits, n)]


def _key(part: int, bits: list[int], mask: int = 0) -> Column:
    """The value that a fingerprint has in a part, with the bits of ``mask`` flipped."""
    value = F.col("print").bitwiseAND(F.lit(_mask(bits)).cast("long")).bitwiseXOR(F.lit(mask).cast("long"))
    return F.struct(F.lit(part).alias("part"), value.alias("value"))


def _expected_candidates(
    prints: DataFrame, groups: list[list[int]], both: np.ndarray, total: int, most: int
) -> list[list[float]]:
    """Candidates per part and threshold: pairs that agree on a part are counted, those that
    differ in ``t`` of its bits are estimated from how often each single bit differs."""
    keys = F.explode(F.array(*[_key(i, group) for i, group in enumerate(groups)]))
    sizes = prints.select(keys.alias("key")).groupBy("key").agg(F.count("*").cast("double").alias("n"))
    pairs = sizes.groupBy("key.part").agg(F.sum(F.col("n") * (F.col("n") - 1) / 2).alias("pairs"))
    equal = {row["part"]: row["pairs"] for row in pairs.collect()}
    ones = both.diagonal() / max(1, total)
    differs = 2 * ones * (1 - ones)
    costs = []
    for i, group in enumerate(groups):
        odds = differs[group] / np.maximum(1 - differs[group], 1e-9)
        ways = np.zeros(most + 1)
        ways[0] = 1
        for o in odds:
            ways[1:] += o * ways[:-1].copy()
        probes = [comb(len(group), t) * total for t in range(most + 1)]
        costs.append([0.0, *np.cumsum(ways * max(1.0, equal.get(i, 0.0)) + probes)])
    return costs


def link_fingerprints(prints: DataFrame, max_distance: int = 2, parts: int = 3, crowded: int = 64) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_distance`` bits.

    Values of a part with over ``crowded`` fingerprints are linked through half-way points, so
    not every single pair is listed there, but everything that is connected stays connected.
    """
    total = prints.count()
    both = bit_agreement(prints)
    groups = correlated_parts(both, total, parts)
    costs = _expected_candidates(prints, groups, both, total, max_distance)
    thresholds = allocate_thresholds(costs, max_distance - parts + 1)

    def keys(flips: bool) -> Column:
        return F.explode(
            F.array(
                *[
                    _key(i, group, mask)
                    for i, (group, t) in enumerate(zip(groups, thresholds, strict=True))
                    if t >= 0
                    for mask, _ in _flips(group, t if flips else 0)
                ]
            )
        )

    index = prints.select("print", keys(flips=False).alias("key"))
    probes = prints.select("print", keys(flips=True).alias("key"))
    sizes = index.groupBy("key").agg(F.count("*").alias("members"))
    busy = staged(sizes.where(F.col("members") > crowded).select("key"), "simhash-busy")

    a = index.join(busy, "key", "left_anti").select("key", F.col("print").alias("a"))
    b = probes.select("key", F.col("print").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    pairs = a.join(b, "key").where((F.col("a") < F.col("b")) & near).select("a", "b")
    many = probes.join(busy, "key", "left_semi").select("print").distinct()
    return pairs.union(link_half_way(many, max_distance))


def link_half_way(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within the distance, by their half-way points."""
    half = max_distance // 2
    flips = [{"mask": mask, "near": n <= half} for mask, n in _flips(range(BITS), ceil(max_distance / 2))]
    flips = F.from_json(F.lit(json.dumps(flips)), "array<struct<mask:long,near:boolean>>")
    around = prints.select("print", F.inline(flips)).withColumn("point", F.col("print").bitwiseXOR(F.col("mask")))
    hubs = around.groupBy("point").agg(F.min(F.when(F.col("near"), F.col("print"))).alias("hub"), F.count("*").alias("n"))
    return (
        around.join(hubs.where("n > 1 AND hub IS NOT NULL"), "point")
        .where("print != hub")
        .select(F.col("print").alias("a"), F.col("hub").alias("b"))
        .distinct()
    )


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_distance: int, **settings) -> DataFrame:
    """``(id, content, print, root, component_id)`` per document; the root tells groups apart."""
    marked = staged(fingerprints(docs, id_col, text_col, shingle), "simhash-prints")
    distinct = staged(marked.groupBy("print").agg(F.min("id").alias("first_id")), "simhash-distinct")
    roots = connected_components(link_fingerprints(distinct.select("print"), max_distance, **settings))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = staged(rooted.join(names, "root").select("print", "root", "component_id"), "simhash-groups")
    return marked.join(named, "print")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    max_distance: int = 2,
    **settings,
) -> DataFrame:
    """One row per document: ``id, fingerprint`` in hexadecimal, ``component_id``."""
    return _grouped(docs, id_col, text_col, shingle, max_distance, **settings).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    max_distance: int = 2,
    **settings,
) -> DataFrame:
    """The document with the smallest id of each group, with all its columns."""
    groups = _grouped(docs, id_col, text_col, shingle, max_distance, **settings)
    first = groups.where(F.col("id").eqNullSafe(F.col("component_id"))).select("root", "id", "content")
    chosen = first.groupBy("root").agg(F.min(F.struct("content", "id")).alias("first"), F.count("*").alias("rows"))
    return only_chosen(docs, chosen.select("first.*", "rows"), id_col, _content(F.col(text_col)))
