"""Build the revenue report: all-time revenue and transaction counts by category.

Only amounts that are JSON numbers contribute to revenue, but every document is counted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.defaults import HIGH_VALUE_THRESHOLD
from tillstream.functions import categories, fields, money
from tillstream.operators.ordered import KeyOrder, count_before

# Document fields that the report depends on.
REPORT_FIELDS = ("amount", "category")

# Limits of the report table's column types: VARCHAR(100), DECIMAL(14,2) and INT.
MAX_CATEGORY_LENGTH = 100
REVENUE_LIMIT = 10**12
MAX_COUNT = 2**31 - 1


class ReportLimitError(ValueError):
    """Raised when a row exceeds the report table's column limits."""


def to_report_category(field: str = "category") -> Column:
    """Convert a category field to the report's `categoria`, defaulting to the unknown category."""
    return categories.fill_unknown(fields.text(field)).alias("categoria")


def tallies(history: DataFrame) -> DataFrame:
    """Aggregate revenue (as `money.PARTIAL_SUM_COLUMNS`) and document counts by category."""
    return history.groupBy(to_report_category()).agg(
        *money.aggregate_partial_sums(fields.as_number_text("amount")),
        F.count("*").alias("qtd_transacoes"),
    )


def compute_exact_totals(history: DataFrame) -> DataFrame:
    """Compute unrounded revenue (null on overflow) and document counts by category."""
    return tallies(history).select(
        "categoria",
        money.combine_partial_sums().alias("total_faturado"),
        "qtd_transacoes",
    )


def round_to_cents(partial_sums: DataFrame) -> DataFrame:
    """Replace the partial sum columns with `total_faturado`, rounded to cents."""
    first_col, *other_cols = money.PARTIAL_SUM_COLUMNS
    rounded = partial_sums.withColumn(
        first_col, money.combine_partial_sums_to_cents()
    ).drop(*other_cols)
    return rounded.withColumnRenamed(first_col, "total_faturado")


def aggregate_revenue_by_category(history: DataFrame) -> DataFrame:
    """Aggregate revenue, rounded to cents, and document counts by category."""
    return round_to_cents(tallies(history))


def customer_tallies(
    history: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Aggregate document counts, revenue and high-value counts by customer id string.

    Revenue is returned as `money.PARTIAL_SUM_COLUMNS`.
    """
    return history.groupBy(fields.text("customer").alias("id_cliente")).agg(
        F.count("*").alias("qtd_transacoes"),
        *money.aggregate_partial_sums(fields.as_number_text("amount")),
        F.count_if(fields.exceeds_threshold("amount", threshold)).alias("high_count"),
    )


def problem() -> Column:
    """Return the first report table limit that a totals row violates, or null if none."""
    return F.expr(f"""CASE
        WHEN length(categoria) > {MAX_CATEGORY_LENGTH} THEN 'category_too_long'
        WHEN total_faturado IS NULL OR abs(round(total_faturado, 2)) >= {REVENUE_LIMIT}
            THEN 'revenue_overflow'
        WHEN qtd_transacoes > {MAX_COUNT} THEN 'count_overflow' END""")


def validate(totals: DataFrame) -> int:
    """Return the row count, or raise `ReportLimitError` if any row violates a limit."""
    violation = F.when(
        F.isnotnull(problem()), F.struct("categoria", problem().alias("problem"))
    )
    row_count, first_error = totals.agg(F.count("*"), F.min(violation)).first()
    if first_error is not None:
        raise ReportLimitError(
            f"{first_error.problem} in category {first_error.categoria!r}"
        )
    return row_count


def to_report_rows(totals: DataFrame) -> DataFrame:
    """Cast validated totals and their `atualizado_em` to the report table's schema."""
    return totals.selectExpr(
        "categoria",
        "CAST(total_faturado AS DECIMAL(14,2))",
        "CAST(qtd_transacoes AS INT)",
        "CAST(atualizado_em AS TIMESTAMP_NTZ)",
    )


def sort_by_revenue(report: DataFrame) -> DataFrame:
    return report.orderBy(F.desc("total_faturado"), "categoria")


def rank_by_revenue(report: DataFrame) -> DataFrame:
    """Sort the report by descending revenue and add `revenue_rank`.

    Producers can send arbitrary categories, so the ranking doesn't assume low cardinality.
    """
    by_revenue = KeyOrder([], ["shortfall", "categoria"])
    sliced = by_revenue.split(
        report.withColumn("shortfall", F.negative("total_faturado"))
    )
    ranked = by_revenue.scan(sliced, ahead=count_before())
    return ranked.selectExpr(*report.columns, "ahead + 1 AS revenue_rank").orderBy(
        "revenue_rank"
    )


def compare_totals(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two `tallies` results by category, using 0 where a category is missing from one."""
    baseline_totals = round_to_cents(baseline).selectExpr(
        "categoria", "total_faturado AS total_before", "qtd_transacoes AS qtd_before"
    )
    return (
        baseline_totals.unionByName(round_to_cents(current), allowMissingColumns=True)
        .groupBy("categoria")
        .agg(
            money.total_cents("total_before").alias("total_before"),
            money.total("qtd_before").alias("qtd_before"),
            money.total_cents("total_faturado").alias("total_faturado"),
            money.total("qtd_transacoes").alias("qtd_transacoes"),
        )
    )


def summarize_recovered_revenue(history: DataFrame, is_recovered: Column) -> DataFrame:
    """Aggregate counts and revenue by category, for recovered documents and for all documents."""
    amount = fields.as_decimal("amount")
    return history.groupBy(to_report_category()).agg(
        F.count_if(is_recovered).alias("qtd_recovered"),
        money.total_cents(F.when(is_recovered, amount)).alias("total_recovered"),
        F.count("*").alias("qtd_transacoes"),
        money.total_cents(amount).alias("total_faturado"),
    )


def summarize_uncounted_revenue(
    history: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Summarize reported revenue and excluded string-typed amounts by category."""
    amounts = history.select(
        to_report_category(),
        fields.as_decimal("amount").alias("counted"),
        F.when(
            F.expr("amount.kind = 'string'"), fields.coerce_to_decimal("amount")
        ).alias("as_text"),
    )
    return amounts.groupBy("categoria").agg(
        F.count("counted").alias("numeric_docs"),
        F.count("as_text").alias("text_docs"),
        F.expr("count_if(counted IS NULL AND as_text IS NULL)").alias("unusable_docs"),
        money.total_cents("counted").alias("counted_total"),
        money.total_cents("as_text").alias("uncounted_total"),
        F.count_if(money.exceeds("as_text", threshold)).alias("high_text_docs"),
    )
