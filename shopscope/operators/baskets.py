"""Products bought on the same invoice, for cross-selling.

Every invoice becomes one basket, the list of its distinct products, and pairs are made inside the
basket. There are far more pairs than lines, and a task keeps a count for every pair that it meets. So
products are dealt into groups: a basket is sent once to each group that it has products of, where only
the pairs that start with these products are made. A task works on one group or a few neighbours, which
keeps its counts few, and a long invoice is split over the groups. Products are numbered first: pairs of
numbers are compared and counted much faster than pairs of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscope.session import checkpointed, new_work_dir
from shopscope.sources.tables import write_table

#: Groups of products. With more of them a task holds fewer counts, but baskets are sent more often.
GROUPS = 16


def shared_invoices(tx: DataFrame) -> DataFrame:
    """``(description, other, invoices)`` for every two products on a common invoice, both ways."""
    sold = tx.where("description IS NOT NULL AND invoice_no IS NOT NULL").select("invoice_no", "description")
    lines = checkpointed(sold.distinct())
    # A written table has a known size, so Spark joins a small one without moving the lines.
    numbered = lines.select("description").distinct().withColumn("product", F.monotonically_increasing_id())
    products = write_table(numbered, new_work_dir(tx.sparkSession, "products"))
    group = F.pmod(F.xxhash64("product"), F.lit(GROUPS))
    baskets = lines.join(products, "description").groupBy("invoice_no").agg(
        F.collect_list("product").alias("products"), F.collect_set(group).alias("groups")
    )
    # Dealing by range reads the baskets twice, first for a sample.
    baskets = checkpointed(baskets.where(F.size("products") > 1))
    dealt = baskets.withColumn("group", F.explode("groups")).repartitionByRange("group", "invoice_no")
    counted = (
        dealt.select("group", "products", F.explode("products").alias("product"))
        .where(F.col("group") == group)
        .select("product", F.explode("products").alias("other"))
        .where("product < other")
        .groupBy("product", "other")
        .agg(F.count("*").alias("invoices"))
    )
    turned = F.struct(F.col("other").alias("product"), F.col("product").alias("other"))
    both = counted.select(F.inline(F.array(F.struct("product", "other"), turned)), "invoices")
    others = products.select(F.col("product").alias("other"), F.col("description").alias("_other"))
    named = both.join(products, "product").join(others, "other")
    return named.select("description", F.col("_other").alias("other"), "invoices")


def products_bought_together(tx: DataFrame, n: int = 10) -> DataFrame:
    """For each product the ``n`` others it shares most invoices with; ties by the other's text."""
    place = Window.partitionBy("description").orderBy(F.col("invoices").desc(), F.col("other").asc())
    ranked = shared_invoices(tx).withColumn("rank", F.row_number().over(place).cast("int"))
    return ranked.where(F.col("rank") <= n).select("description", "rank", "other", "invoices")
