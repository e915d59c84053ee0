"""Exact, near and passage deduplication against brute force."""

from __future__ import annotations

import hashlib
import random
import string

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shopscope.llm.components import connected_components
from shopscope.llm.exact_dedup import drop_exact_copies, exact_groups
from shopscope.llm.simhash_dedup import (
    allocate_thresholds,
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    near_duplicate_groups,
)
from shopscope.llm.spans import drop_repeated_spans, sentences

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def find_groups(items, linked):
    """Smallest reachable item of each, by plain search."""
    out = {}
    for item in sorted(items):
        if item not in out:
            todo = [item]
            while todo:
                at = todo.pop()
                if at not in out:
                    out[at] = item
                    todo += [other for other in items if other not in out and linked(at, other)]
    return out


@pytest.mark.parametrize("content_hash", [F.md5, lambda c: F.substring(F.md5(c), 1, 1)], ids=["md5", "colliding"])
def test_exact_groups(odd_documents, content_hash):
    rows = odd_documents.collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.text or "").translate(LOWER), []).append(r.doc_id)
    expected = sorted(
        (
            (r.doc_id or 0, max((i for i in groups[f] if i), default=None), len(groups[f]), hashlib.sha256(f.encode()).hexdigest())
            for r in rows
            for f in [(r.text or "").translate(LOWER)]
        ),
        key=str,
    )
    found = exact_groups(odd_documents, content_hash=content_hash).collect()
    assert sorted(((r.doc_id or 0, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_exact_copies_are_dropped_with_their_columns_kept(odd_documents, no_documents):
    docs = odd_documents.withColumn("kept_id", F.lit("mine"))
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 3, 5, 6, 7, 8, 9]
    assert drop_exact_copies(no_documents).count() == 0


def test_ids_that_repeat_with_other_texts(spark):
    """Each text stays once, although its copy shares an id with one that stays."""
    one, other = "one two three four five", "six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, one), (5, one), (5, other), (9, other)], "doc_id long, text string")
    assert sorted(drop_exact_copies(docs).collect()) == [(5, one), (9, other)]
    docs = spark.createDataFrame([(3, one), (5, other), (5, one), (5, other)], "doc_id long, text string")
    assert sorted(drop_near_duplicates(docs).collect()) == [(3, one), (5, other)]


def test_components_of_chains_stars_and_loops(spark):
    r = random.Random(5)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(5, 5)]
    links += [(r.randrange(300, 400), r.randrange(300, 400)) for _ in range(60)]
    nodes = {n for link in links for n in link if link[0] != link[1]}
    both = {(a, b) for a, b in links} | {(b, a) for a, b in links}
    expected = find_groups(nodes, lambda a, b: (a, b) in both)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == expected and len(found) == len(expected)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The cat sat on THE mat the cat sat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) == expected
    assert fingerprint("one two") == xxhash.xxh64_intdigest("one two", 42)
    assert fingerprint(None) == fingerprint(" \t") == 0


@pytest.mark.parametrize("distance,crowded", [(2, 64), (2, 2), (3, 64), (3, 3)])
def test_links_connect_the_same_fingerprints_as_all_pairs(spark, distance, crowded):
    r = np.random.default_rng(distance)
    centres = r.integers(0, 2**63, 12)
    prints = {int(c) for c in centres}
    for centre in centres:
        at = int(centre)
        for _ in range(12):
            for bit in r.integers(0, 63, r.integers(1, 5)):
                at ^= 1 << int(bit)
            prints.add(at)
    expected = find_groups(prints, lambda a, b: (a ^ b).bit_count() <= distance)
    df = spark.createDataFrame([(p,) for p in prints], "print long")
    links = link_fingerprints(df, distance, parts=3, crowded=crowded)
    assert all((x.a ^ x.b).bit_count() <= distance for x in links.collect())
    found = {x.node: x.root for x in connected_components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == expected


def test_thresholds_take_the_cheapest_combination():
    assert allocate_thresholds([[0, 5, 9, 50], [0, 1, 2, 3], [0, 5, 9, 50]], 0) == [-1, 2, -1]
    assert allocate_thresholds([[0, 1, 90, 900]] * 3, 0) == [0, 0, 0]


def test_near_duplicate_groups(odd_documents, no_documents):
    rows = odd_documents.collect()
    prints = {r.doc_id: fingerprint(r.text) for r in rows if r.doc_id}
    groups = find_groups(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = near_duplicate_groups(odd_documents).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found if r.doc_id} == {
        i: (f"{p:016x}", groups[i]) for i, p in prints.items()
    }
    kept = {r.doc_id for r in drop_near_duplicates(odd_documents).collect()}
    assert set(groups.values()) <= kept
    assert near_duplicate_groups(no_documents).count() == 0


def test_repeated_passage_stays_in_the_first_document_only(spark):
    r = random.Random(3)

    def prose(n):
        return " ".join(" ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(9)) + "." for _ in range(n))

    passage, single = prose(6), " ".join("".join(r.choices("xyz", k=6)) for _ in range(60)) + "."
    note = "Free to copy. Keep this. Thank you."
    texts = [prose(4) for _ in range(6)]
    rows = [
        (1, f"{texts[0]} {passage} {prose(2)}"),
        (2, f"{texts[1]}\n{passage}\n{texts[2]}"),
        (3, f"{texts[3]} {single}"),
        (4, f"{single} {texts[4]}"),
        (5, f"{note} {texts[5]}"),
        (6, f"{note} {texts[5][:30]}"),
        (7, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("at", F.lit(1))
    found = {x.doc_id: x for x in drop_repeated_spans(docs).collect()}
    assert found[2].text == f"{texts[1]}\n{texts[2]}" and found[2].removed_sentences == 6
    assert found[4].text == texts[4]
    for i in (1, 3, 5, 6, 7):
        assert (found[i].text, found[i].removed_sentences) == (dict(rows)[i], 0)


def test_passages_of_fifty_words_are_found_wherever_sentences_begin(spark):
    r = random.Random(8)

    def words(n, end=0.0):
        return ["".join(r.choices("abcdefgh", k=6)) + "." * (r.random() < end) for _ in range(n)]

    rows, passages = [], {}
    for i in range(0, 400, 2):
        passages[i + 1] = words(50, end=r.choice([0, 0.03, 0.1]))
        for at in (i, i + 1):
            rows.append((at, " ".join(words(r.randrange(30)) + passages[i + 1] + words(r.randrange(30)))))
    found = {x.doc_id: x for x in drop_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        lost = set(text.split()) - set(found[i].text.split())
        assert lost <= set(passages.get(i, [])) and (len(lost) >= 25) == (i in passages) == (found[i].removed_sentences > 0)


@pytest.mark.parametrize("letters,stop,longest_note", [((0x4E00, 0x9F00), "。", 40), ((0x3041, 0x3090), "！", 40), ((0x0E01, 0x0E2F), "\n", 110)])
def test_passages_in_scripts_without_spaces(spark, letters, stop, longest_note):
    r = random.Random(4)

    def prose(n):
        """Random characters, made up for this test."""
        return "".join(chr(r.randrange(*letters)) for _ in range(n))

    passage, note = "".join(prose(30) + stop for _ in range(6)), prose(longest_note) + stop
    own = [prose(80) + stop for _ in range(4)]
    rows = [(1, own[0] + passage), (2, own[1] + passage + own[2]), (3, note + own[2][:20]), (4, note + own[3])]
    found = {x.doc_id: x.text for x in drop_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(rows) | {2: own[1] + own[2]}


def test_passages_in_odd_documents(odd_documents, no_documents):
    found = drop_repeated_spans(odd_documents)
    assert found.count() == odd_documents.count() and found.columns[:5] == odd_documents.columns
    assert drop_repeated_spans(no_documents).count() == 0
    for text in ("a. b\n\nc", "", "...", "x.\n \n", "no end", "一。二！ x。y\n。"):
        assert "".join(sentences(text)) == text


@pytest.mark.parametrize(("frequent", "least_words"), [(0, 0), (3, 0), (10_000, 10)])
def test_removed_passages_equal_a_search_by_hand(spark, frequent, least_words):
    """Short sentences from a small stock, so that many runs of three repeat; made up for this test."""
    r = random.Random(12)
    stock = [f"{word} is what number {i} says. " for i, word in enumerate("abcdefgh")]
    docs = {i: r.choices(stock, k=r.randint(0, 12)) for i in range(60)}
    first: dict[tuple, int] = {}
    for i, text in docs.items():
        for at in range(len(text) - 2):
            first.setdefault(tuple(text[at : at + 3]), i)
    expected = {}
    for i, text in docs.items():
        covered, seen = set(), set()
        for at in range(len(text) - 2):
            run = tuple(text[at : at + 3])
            if first[run] != i or run in seen:
                covered |= {at, at + 1, at + 2}
            seen.add(run)
        expected[i] = "".join(s for at, s in enumerate(text) if at not in covered)
    assert len(set(first.values())) > 5
    df = spark.createDataFrame([(i, "".join(text)) for i, text in docs.items()], "doc_id long, text string").repartition(4)
    found = {x.doc_id: x.text for x in drop_repeated_spans(df, least_words=least_words, frequent=frequent).collect()}
    assert found == expected
