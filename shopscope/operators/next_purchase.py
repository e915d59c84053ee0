"""How likely customers are to buy again soon, learned from what they did before.

The past itself gives the examples: for several earlier dates, what a customer had done by then
and whether a purchase followed. A logistic regression learns from these and is applied to what
customers have done by now. Lines from the date of prediction on play no part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.functions.dates import ntz_literal
from shopscope.session import checkpointed

TRAITS = ("invoices", "recent_3", "recent_6", "recent_12", "rate", "idle_months", "known_months", "spend")


def months_back(ts: Column, as_of: dt.date) -> Column:
    """Whole months from ``ts`` to ``as_of``: 0 in the last month before it."""
    months = (as_of.year - F.year(ts)) * 12 + as_of.month - F.month(ts)
    return months - (F.day(ts) >= as_of.day).cast("int")


def purchase_examples(tx: DataFrame, as_of: dt.date, horizon: int = 3, dates: int = 4) -> DataFrame:
    """What each customer had done by ``as_of`` and by ``dates`` earlier dates, ``horizon`` months apart.

    ``ago`` tells how many months before ``as_of`` that was, and ``bought`` whether a purchase came
    within the next ``horizon`` months (unknown, and 0, for ``as_of`` itself).
    """
    past = tx.where(F.col("invoice_ts") < ntz_literal(as_of))
    months = past.groupBy("customer_id", months_back(F.col("invoice_ts"), as_of).alias("back")).agg(
        F.count_distinct("invoice_no").alias("n"), F.sum("line_total").cast("double").alias("spent")
    )
    seen_from = F.explode(F.array(*[F.lit(i * horizon) for i in range(dates + 1)]))
    seen = months.withColumn("ago", seen_from).withColumn("back", F.col("back") - F.col("ago"))
    back, n = F.col("back"), F.col("n")

    def within(months: int) -> Column:
        return F.sum(F.when(back.between(0, months - 1), n).otherwise(0))

    known = F.max(F.when(back >= 0, back))
    invoices = F.sum(F.when(back >= 0, n).otherwise(0))
    figures = seen.where(back >= -horizon).groupBy("ago", "customer_id").agg(
        F.max((back < 0).cast("int")).alias("bought"),
        invoices.alias("invoices"),
        *[within(m).alias(f"recent_{m}") for m in (3, 6, 12)],
        (invoices / (known + 1)).alias("rate"),
        F.min(F.when(back >= 0, back)).alias("idle_months"),
        known.alias("known_months"),
        F.sum(F.when(back >= 0, F.col("spent")).otherwise(0.0)).alias("spend"),
    )
    traits = F.array(*[F.log1p(F.col(trait).cast("double")) for trait in TRAITS])
    return figures.where("known_months IS NOT NULL").select("ago", "customer_id", "bought", "invoices", traits.alias("traits"))


def learn_purchases(examples: DataFrame) -> LogisticRegressionModel:
    """A model of ``bought``, from the examples of earlier dates.

    Two blank examples, one of either outcome, are added, so that a short or one-sided past gives
    a cautious model instead of none.
    """
    blank = examples.sparkSession.createDataFrame([(0, [0.0] * len(TRAITS)), (1, [0.0] * len(TRAITS))], "bought int, traits array<double>")
    rows = examples.where("ago > 0").select("bought", "traits").union(blank)
    rows = checkpointed(rows.select(F.col("bought").cast("double").alias("label"), array_to_vector("traits").alias("features")))
    return LogisticRegression(regParam=1e-3, maxIter=100).fit(rows)


def purchase_chances(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """``customer_id, probability, invoices`` for every customer known by the date of prediction."""
    now = examples.where("ago = 0").withColumn("features", array_to_vector("traits"))
    return model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("probability"), "invoices")


def prediction_quality(chances: DataFrame, tx: DataFrame, as_of: dt.date, horizon: int = 3) -> DataFrame:
    """One row on how ``chances`` compare with the purchases that followed.

    ``auc`` is the area under the ROC curve, ``auc_invoices`` that of ranking customers by their
    number of invoices, both null unless some bought and some did not.
    """
    end = F.add_months(F.lit(as_of), horizon).cast("timestamp_ntz")
    buyers = tx.where((F.col("invoice_ts") >= ntz_literal(as_of)) & (F.col("invoice_ts") < end))
    buyers = buyers.select("customer_id").distinct().withColumn("label", F.lit(1.0))
    judged = checkpointed(chances.join(buyers, "customer_id", "left").fillna(0.0, ["label"]))
    error = F.avg((F.col("probability") - F.col("label")) ** 2)
    customers, bought, squared = judged.agg(F.count("*"), F.sum("label"), error).first()
    areas = [None, None]
    if bought and bought < customers:
        ranked = judged.withColumn("invoices", F.col("invoices").cast("double"))
        areas = [BinaryClassificationEvaluator(rawPredictionCol=c).evaluate(ranked) for c in ("probability", "invoices")]
    columns = "as_of date, customers bigint, bought bigint, squared_error double, auc double, auc_invoices double"
    return tx.sparkSession.createDataFrame([(as_of, customers, int(bought or 0), squared, *areas)], columns)
