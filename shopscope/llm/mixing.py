"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but never more than
``max_epochs`` times its own size; what a full source cannot take is shared out again by
weight among the others until none is above its limit. A source whose target is 2.4 times its
size then takes each of its documents twice and four tenths of them once more. Which ones is
decided by a seeded hash of the id, so reruns agree.

The last, fractional repetition takes whole documents in the order of their hash until the target
is reached; only the document that reaches it is cut short. Where that happens is found by adding
up the words of 1024 ranges of hashes, then of 1024 ranges within the right one, and once more, so
no source's documents are sorted.

Defined results: a null text has no words; documents without a source form a source of their
own; a source without words gives none of its documents; repeated rows are documents of their own that share
one draw. Other columns are passed through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopscope.llm.staging import fresh_name, staged

#: White space between words: the space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: Hashes have three times this many bits, and each pass over the sizes settles as many.
BITS = 10


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(id_col: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 3 * BITS))


def mixing_plan(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3, seed: int = 7, id_col: str = "doc_id"
) -> DataFrame:
    """One row per source from ``(id, source, size)``.

    ``target`` is what the source gives to a mix as large as all sources together; sources
    take ``weights`` in the order of their names, null last, repeating. ``epochs`` are whole
    repetitions; documents whose hash is below ``cut_at`` come once more, the one at ``cut_at``
    with a ``cut_share`` of its words.
    """
    sizes = staged(sizes.select("source", _draw(id_col, seed).alias("draw"), "size"), "mix-draws")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")
    )
    # Sources in the order in which a rising water level fills them up: those before the first
    # one that is not full get their limit, the others share the rest by weight.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    so_far, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    targets = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("limit", (F.col("source_size") * max_epochs).cast("double"))
        .withColumn(
            "level",
            (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(so_far), F.lit(0.0)))
            / F.sum("weight").over(onward),
        )
        .withColumn("not_full", F.col("level") * F.col("weight") <= F.col("limit"))
        .withColumn("final", F.max(F.when(F.col("not_full"), F.struct(-F.col("limit") / F.col("weight"), "level"))).over(everything)["level"])
        .withColumn("target", F.least("limit", F.coalesce(F.col("final") * F.col("weight"), F.col("limit"))))
        .withColumn("epochs", F.coalesce(F.floor(F.expr("try_divide(target, source_size)")), F.lit(0)))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .select("source", "source_size", "target", "epochs", "rest")
    )
    targets = staged(targets, "mix-targets")
    cut = targets.where("rest > 0").select(F.col("source").alias("of"), F.lit(0).cast("long").alias("range"), "rest")
    upto = Window.partitionBy("of").orderBy("range")
    for bits in (2 * BITS, BITS, 0):
        inside = F.col("of").eqNullSafe(F.col("source")) & (F.shiftright("draw", bits + BITS) == F.col("range"))
        ranges = sizes.join(cut, inside).groupBy("of", "rest", F.shiftright("draw", bits).alias("range"))
        ranges = ranges.agg(F.sum("size").alias("words")).withColumn("upto", F.sum("words").over(upto))
        reached = F.min(F.struct("range", (F.col("rest") - F.col("upto") + F.col("words")).alias("rest"), "words"))
        cut = ranges.where("upto > rest").groupBy("of").agg(reached.alias("cut")).select("of", "cut.*")
        cut = staged(cut, "mix-cut")
    plan = targets.join(cut.withColumnRenamed("rest", "more"), F.col("of").eqNullSafe(F.col("source")), "left").select(
        "source",
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.col("epochs")).otherwise(0).alias("epochs"),
        F.coalesce("range", F.lit(0)).alias("cut_at"),
        F.coalesce(F.col("more") / F.col("words"), F.lit(0.0)).alias("cut_share"),
    )
    return staged(plan, "mix-plan")


def _with_copies(
    docs: DataFrame, plan: DataFrame, source_col: str, size: Column, id_col: str, seed: int
) -> tuple[DataFrame, str, str]:
    """``docs`` with the plan of its source, its whole copies and the words of a copy cut short.

    Also returns the names of the last two columns.
    """
    own = {c: fresh_name(docs, f"mix_{c}") for c in (*plan.columns, "copies", "cut")}
    plan = plan.withColumnsRenamed({c: own[c] for c in plan.columns})
    draw = _draw(id_col, seed)
    whole = F.col(own["epochs"]) + F.when(draw < F.col(own["cut_at"]), 1).otherwise(0)
    part = F.when(draw == F.col(own["cut_at"]), F.round(F.col(own["cut_share"]) * size)).otherwise(0)
    mixed = docs.join(plan, docs[source_col].eqNullSafe(plan[own["source"]]))
    mixed = mixed.withColumns({own["copies"]: whole.cast("int"), own["cut"]: part.cast("int")})
    return mixed, own["copies"], own["cut"]


def mix_sizes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 7,
    **settings,
) -> DataFrame:
    """How many words the mix takes of each document.

    Returns ``id, source, size, source_size, target, taken``; ``settings`` go to
    :func:`mixing_plan`.
    """
    sizes = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
    )
    sizes = staged(sizes, "mix-sizes")
    plan = mixing_plan(sizes, seed=seed, id_col="id", **settings)
    mixed, copies, cut = _with_copies(sizes, plan, "source", F.col("size"), "id", seed)
    return mixed.select(
        F.col("id").alias(id_col),
        "source",
        "size",
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col(copies) * F.col("size") + F.col(cut)).alias("taken"),
    )


def _first_words(text: Column, n: Column) -> Column:
    """The first ``n`` words of ``text`` with the white space around them."""
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    leading = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    return F.array_join(F.slice(pieces, F.lit(1), n + leading), "")


def mix_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 7,
    **settings,
) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, with the columns of ``docs``.

    The one document of a source that is taken in part comes once with its first words only.
    """
    size = word_count(F.col(text_col))
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"))
    plan = mixing_plan(sizes, seed=seed, id_col="id", **settings)
    mixed, copies, cut = _with_copies(docs, plan, source_col, size, id_col, seed)
    copy = fresh_name(mixed, "mix_copy")
    times = F.col(copies) + F.when(F.col(cut) > 0, 1).otherwise(0)
    repeated = mixed.where(times > 0).withColumn(copy, F.explode(F.sequence(F.lit(1), times)))
    text = F.when(F.col(copy) > F.col(copies), _first_words(F.col(text_col), F.col(cut))).otherwise(F.col(text_col))
    return repeated.withColumn(text_col, text).select(*docs.columns)
