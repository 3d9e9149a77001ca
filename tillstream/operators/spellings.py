"""Detect spelling variants that the report treats as separate categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import categories, fields
from tillstream.operators.joins import lookup_join
from tillstream.sources.scratch import checkpoint


def find_canonical_spellings(history: DataFrame) -> DataFrame:
    """Return each category with its normalised form and that form's most frequent spelling.

    Documents are aggregated first, so each distinct name is normalised only once.
    """
    category_counts = checkpoint(
        history.groupBy(fields.text("category").alias("categoria"))
        .agg(F.count("*").alias("documents"))
        .filter("categoria IS NOT NULL")
        .withColumn("folded", categories.normalise_category("categoria"))
    )
    canonical_spellings = category_counts.groupBy("folded").agg(
        F.count("*").alias("spellings"),
        F.expr("min_by(categoria, struct(-documents, categoria)) AS preferred"),
    )
    return lookup_join(category_counts, canonical_spellings, ["folded"])
