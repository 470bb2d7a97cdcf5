"""How likely customers are to order again soon, learned from how earlier customers went on."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["orders", "recent_orders", "last_seen", "first_seen"]


def order_habits(orders: DataFrame, as_of: dt.date, horizon: int) -> DataFrame:
    """Features of every customer with an order before ``as_of``, from those orders alone: how many, how many within
    ``horizon`` days, and the weeks since the last and the first one, all on a log scale."""
    day, until = F.to_date("order_date"), F.lit(as_of)
    weeks = [F.floor(F.date_diff(until, F.col(c)) / 7) for c in ("last", "first")]
    past = orders.where(day < until).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(day >= F.date_sub(until, horizon)).alias("recent"), F.max(day).alias("last"), F.min(day).alias("first"))
    values = zip(FEATURES, [F.col("n"), F.col("recent"), *weeks], strict=True)
    return past.select("customer_id", *[F.log1p(v.cast("double")).alias(name) for name, v in values])


def repurchase_scores(customers: DataFrame, orders: DataFrame, as_of: dt.date, horizon: int = 92, past_periods: int = 4) -> DataFrame:
    """The probability that each customer with an order before ``as_of`` orders again within ``horizon`` days.

    A logistic regression learns from the last ``past_periods`` periods of that length before ``as_of``: what was known at
    the start of each, and who ordered in it. Customers with the same features are one weighted example, so what it
    trains on grows with the variety of habits, not with the customers. Later orders play no part. If no
    past period has both outcomes, everybody gets the smoothed share of those who ordered."""
    known = (orders.select("id", "customer_id", "order_date").distinct().where(F.to_date("order_date") < F.lit(as_of))
             .join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi"))
    examples = None
    for period in range(1, past_periods + 1):
        start = as_of - dt.timedelta(days=horizon * period)
        day = F.to_date("order_date")
        returned = known.where((day >= F.lit(start)) & (day < F.date_add(F.lit(start), horizon))).select("customer_id").distinct()
        rows = order_habits(known, start, horizon).join(returned.withColumn("label", F.lit(1.0)), "customer_id", "left").fillna(0.0, ["label"])
        examples = rows if examples is None else examples.union(rows)
    examples = examples.groupBy(*FEATURES, "label").agg(F.count(F.lit(1)).cast("double").alias("weight")).orderBy(*FEATURES, "label").checkpoint()
    seen, positive = examples.agg(F.coalesce(F.sum("weight"), F.lit(0.0)), F.coalesce(F.sum(F.col("weight") * F.col("label")), F.lit(0.0))).first()
    scored = order_habits(known, as_of, horizon)
    if not 0 < positive < seen:
        return scored.select("customer_id", F.lit((positive + 1) / (seen + 2)).alias("probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-9, maxIter=200).fit(vectors.transform(examples))
    # As a plain expression, the scores need no functions of the model's session in the tasks.
    margin = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients, strict=True)), F.lit(float(model.intercept)))
    return scored.select("customer_id", (1 / (1 + F.exp(-margin))).alias("probability"))
