"""Searches of the product index against searches of the lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopscope.operators import product_index
from shopscope.operators.filters import search_products
from shopscope.plans.reports import clean_lines
from tests.compare import assert_same_rows, spark_rows

# Made-up descriptions with odd letter forms, very short texts and signs of regular expressions.
TEXTS = ["RED MUG", "red  mug", "BİG KİT", "big \u212aıt", "ſilk bag", "Crème SET", "CRÈME set", "\u212bngström", "ab", "", None,
         "a.b (new)", "STRASSE", "straße", "RED MUG " * 400, "lamp|mug", "ΣΑΣ mug", "mu\ng", "RED MUG"]
SEARCHES = ["mug", " red.*mug ", "kit", "SILK|kit", "crème", "ångs", "strasse", "straße", "ab", "m.g", "mugs?", r"a\.b", "^red",
            "set$", "(red|big) ", "lamp|", "big|zz", "nothing like it", "KİT", "", None]


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("index"))
    rows = [(text, dt.datetime(2023, 1, 1, i % 24), str(i)) for i, text in enumerate(TEXTS)]
    lines = spark.createDataFrame(rows, "description string, invoice_ts timestamp_ntz, invoice_no string")
    product_index.save_product_index(lines, folder)
    return folder, lines


@pytest.mark.parametrize("search", SEARCHES)
def test_finds_what_a_search_of_the_lines_finds(spark, made_up, search):
    folder, lines = made_up
    found = product_index.search_product_index(spark, folder, search)
    assert_same_rows(spark_rows(found), spark_rows(search_products(lines, search)))


def test_many_products_found_are_joined(spark, made_up, monkeypatch):
    folder, lines = made_up
    monkeypatch.setattr(product_index, "MOST_NAMED", 2)
    found = product_index.search_product_index(spark, folder, "mug")
    assert_same_rows(spark_rows(found), spark_rows(search_products(lines, "mug")))


def test_pieces_are_known_only_for_fixed_text():
    assert product_index.required_pieces("Lamp|red.*mug") == [["amp", "lam"], ["mug", "red"]]
    for unsure in ("lamps?", "lamp|", "la", "(lamp)", r"lamp\b", "lamp{0}", "[l]amp"):
        assert product_index.required_pieces(unsure) == []


def test_letters_equal_to_a_search_are_folded_alike(spark):
    letters = [c for c in map(chr, range(0x20, 0xFF)) if c.isalpha() and product_index.FIXED_TEXT.fullmatch(c * 3)]
    assert len(letters) > 50
    signs = spark.range(1, 0x10000).where("id NOT BETWEEN 55296 AND 57343").select(F.expr("decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE')").alias("c"))
    matched = F.array(*[F.when(F.col("c").rlike(f"(?iu){letter}"), F.lit(letter)) for letter in letters])
    wrong = signs.select("c", F.explode(F.array_compact(matched)).alias("letter")).where(product_index.folded(F.col("c")) != F.col("letter"))
    assert wrong.collect() == []


def test_reads_only_products_that_may_match(spark, small_dir, scratch_dir):
    lines = clean_lines(spark, small_dir)
    product_index.save_product_index(lines, scratch_dir)
    found = product_index.search_product_index(spark, scratch_dir, "lantern")
    assert_same_rows(spark_rows(found), spark_rows(search_products(lines, "lantern")))
    assert "PushedFilters: [In(description" in found._jdf.queryExecution().toString()
    every = spark.read.parquet(f"{scratch_dir}/products").count()
    assert 0 < product_index.candidate_products(spark, scratch_dir, "lantern").count() < every


def test_no_lines(spark, scratch_dir):
    none = spark.createDataFrame([], "description string, invoice_ts timestamp_ntz, invoice_no string")
    product_index.save_product_index(none, scratch_dir)
    assert product_index.search_product_index(spark, scratch_dir, "mug").isEmpty()
