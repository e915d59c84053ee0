"""Product search over lines stored by product, with an index of their descriptions.

A search tries its pattern on distinct descriptions instead of on every line, and only on those
that hold the three-character pieces any match must have. The lines lie sorted by description, so
the few products found are read from the row groups that may hold them. A pattern without such
pieces, like ``l.n``, is tried on every distinct description. Results are those of
:func:`shopscope.operators.filters.search_products`.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.search import case_insensitive_match, normalize_search
from shopscope.session import checkpointed
from shopscope.sources.tables import write_table

PIECE = 3
#: Letters that a search takes for another one's capital or small form, beyond the usual pairs.
ODD_FORMS, THEIR_LETTERS = "KſİıÅ", "ksiiå"
#: Runs of characters that stand for themselves in a pattern and have no further odd forms.
FIXED_TEXT = re.compile(r"[ !\"#%&',/0-9:;<=>@_`a-z~à-öø-þ-]{3,}")
#: Signs that can make the text beside them optional or give it another meaning.
REGEX_SIGNS = re.compile(r"[\\\[\](){}?*+]")
#: Up to so many products found are named in the scan of the lines; more are joined.
MOST_NAMED = 1000


def folded(text: Column) -> Column:
    """Text with the forms of a letter that a search doesn't tell apart written alike."""
    return F.lower(F.translate(text, ODD_FORMS, THEIR_LETTERS))


def _pieces(text: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (PIECE - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(PIECE))))


def required_pieces(pattern: str) -> list[list[str]]:
    """For each alternative of a pattern, pieces that every match holds; empty if one has none."""
    pattern = pattern.replace(".*", ".")
    if REGEX_SIGNS.search(pattern):
        return []
    found = []
    for alternative in pattern.lower().split("|"):
        runs = FIXED_TEXT.findall(alternative)
        found.append(sorted({run[i : i + PIECE] for run in runs for i in range(len(run) - PIECE + 1)}))
    return found if all(found) else []


def save_product_index(lines: DataFrame, folder: str) -> None:
    """Write ``lines`` sorted by description, their distinct ``products``, and the ``pieces`` of these.

    Lines of a very frequent product are spread over several files by time and invoice.
    """
    spread = lines.repartitionByRange("description", "invoice_ts", "invoice_no")
    stored = write_table(spread.sortWithinPartitions("description"), f"{folder}/lines")
    distinct = stored.where("description IS NOT NULL").select("description").distinct()
    products = write_table(distinct.select(F.xxhash64("description").alias("product"), "description"), f"{folder}/products")
    pieces = products.select(F.explode(_pieces(folded(F.col("description")))).alias("piece"), "product")
    write_table(pieces.repartitionByRange("piece", "product").sortWithinPartitions("piece"), f"{folder}/pieces")


def candidate_products(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """The products that may match: all, unless the pattern has pieces to look up.

    Products whose hashes collide come together, which the pattern then tells apart.
    """
    products = spark.read.parquet(f"{folder}/products")
    alternatives = required_pieces(pattern)
    if not alternatives:
        return products
    listed = spark.read.parquet(f"{folder}/pieces").where(F.col("piece").isin(sorted(set().union(*alternatives))))
    held = listed.groupBy("product").agg(F.collect_set("piece").alias("held"))
    complete = F.lit(False)
    for pieces in alternatives:
        complete |= F.size(F.array_except(F.array(*map(F.lit, pieces)), "held")) == 0
    return products.join(held.where(complete), "product", "left_semi")


def search_product_index(spark: SparkSession, folder: str, search: str | None = "") -> DataFrame:
    """The stored lines whose description matches, as ``search_products`` returns them."""
    lines, pattern = spark.read.parquet(f"{folder}/lines"), normalize_search(search)
    if pattern is None:
        return lines
    candidates = candidate_products(spark, folder, pattern)
    found = checkpointed(candidates.where(case_insensitive_match(F.col("description"), pattern)).select("description"))
    few = [row["description"] for row in found.limit(MOST_NAMED + 1).collect()]
    if len(few) <= MOST_NAMED:
        return lines.where(F.col("description").isin(few))
    return lines.join(found, "description", "left_semi").select(*lines.columns)
