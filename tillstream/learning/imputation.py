"""Impute a sale's category from its amount and the customer's purchase history, using naive Bayes.

The model is two frequency tables. It grows with the number of customers and is applied with joins.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.learning.signals import AMOUNT_BAND_SQL, NUM_AMOUNT_BANDS
from tillstream.operators.joins import lookup_join

# Weight of the shop-wide category prior, as an equivalent number of the customer's own sales.
PRIOR_PSEUDOCOUNT = 3


class CategoryModel(NamedTuple):
    # Per customer and category: the purchase count, `bought`.
    habits: DataFrame
    # Per category and amount `band`: the category's `prior` and the band's `likelihood` in it.
    prices: DataFrame


def train(sales: DataFrame) -> CategoryModel:
    """Fit the model. The input sales must be deduplicated and have a category."""
    by_customer_category = sales.filter("id_cliente IS NOT NULL").groupBy(
        "id_cliente", "categoria"
    )
    band_likelihoods = (
        sales.groupBy("categoria", F.expr(AMOUNT_BAND_SQL).alias("band"))
        .count()
        .groupBy("categoria")
        .agg(
            F.expr("map_from_entries(collect_list((band, count))) AS by_band"),
            F.sum("count").alias("sales"),
        )
        .withColumn("prior", F.col("sales") / sales.selectExpr("count(*)").scalar())
        .selectExpr("*", f"explode(sequence(0, {NUM_AMOUNT_BANDS - 1})) AS band")
        .selectExpr(
            "categoria",
            "band",
            "prior",
            f"(coalesce(by_band[band], 0) + 1 / {NUM_AMOUNT_BANDS}) / (sales + 1) AS likelihood",
        )
    )
    return CategoryModel(
        by_customer_category.agg(F.count("*").alias("bought")), band_likelihoods
    )


def predict(model: CategoryModel, sales: DataFrame) -> DataFrame:
    """Add the most probable category as `predicted`.

    Of the categories that a customer never bought, only the band's top category can score highest.
    Scoring that one and the customer's own gives the exact result without trying every category.
    Each (customer, band) pair is scored once, so only the join back to the sales must handle skew.
    """
    join_keys = ["id_cliente", "band"]
    banded_sales = sales.selectExpr("*", f"{AMOUNT_BAND_SQL} AS band")
    customer_bands = banded_sales.select(join_keys).distinct()

    def candidate_sql(purchase_count: str) -> str:
        return f"(-({purchase_count} + {PRIOR_PSEUDOCOUNT} * prior) * likelihood AS doubt, categoria)"

    top_by_band = model.prices.groupBy("band").agg(
        F.expr(f"min({candidate_sql('0')}) AS guess")
    )
    purchase_counts = lookup_join(model.habits, customer_bands, ["id_cliente"], "inner")
    customer_candidates = lookup_join(
        purchase_counts, model.prices, ["categoria", "band"]
    )
    predictions = (
        customer_candidates.selectExpr(
            *join_keys, f"{candidate_sql('bought')} AS guess"
        )
        .unionByName(lookup_join(customer_bands, top_by_band, ["band"], "inner"))
        .groupBy(join_keys)
        .agg(F.expr("min(guess).categoria AS predicted"))
    )
    return lookup_join(banded_sales, predictions, join_keys).drop("band")


def evaluate_accuracy(model: CategoryModel, predictions: DataFrame) -> DataFrame:
    """Compute accuracy on sales with a known category, alongside a majority-class baseline."""
    majority_category = model.prices.selectExpr(
        "min_by(categoria, (-prior, categoria))"
    ).scalar()
    return (
        predictions.filter("categoria IS NOT NULL")
        .withColumn("commonest", majority_category)
        .selectExpr(
            "count(*) AS holdout_sales",
            "avg(int(predicted <=> categoria)) AS accuracy",
            "avg(int(commonest <=> categoria)) AS baseline_accuracy",
        )
    )
