"""Exploratory data analysis of the raw tables, run per section or as a full report."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, log1p

from cartlight.functions.columns import ratio, weekday_name
from cartlight.operators import profile
from cartlight.operators.distributions import describe, describe_counts, histogram
from cartlight.operators.features import ACTIVE_WITHIN_DAYS, compute_user_recency
from cartlight.operators.profile import FREQUENT
from cartlight.session import run_concurrently
from cartlight.sources.schemas import RAW_TABLES
from cartlight.sources.scratch import materialize, new_scratch_path, write_table
from cartlight.sources.tables import Tables

TOP_DEPARTMENTS_LIMIT = 15
HOLDOUT_TOP_K = 20
# Upper bounds of the truncated histograms, also used as their bin counts.
FEW_ORDERS, USUAL_BASKET = 30, 40
WIDE_BINS, GAP_BINS = 50, 30

_LOG_TOLERANCE = 1e-11


class Study:
    """Report sections, one per public method, that share DataFrames through cached properties."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.tables = Tables(spark, data_dir)

    @cached_property
    def sales(self) -> DataFrame:
        return profile.aggregate_product_sales(self.tables["prior_lines"])

    @cached_property
    def baskets(self) -> DataFrame:
        return profile.basket_sizes(self.tables["prior_lines"]).select("value")

    @cached_property
    def users(self) -> DataFrame:
        recency = compute_user_recency(self.tables["shop_orders"])
        return recency.selectExpr("n_orders as value", "is_active")

    @cached_property
    def timings(self) -> DataFrame:
        return profile.count_order_timings(self.tables["shop_orders"])

    def nulls(self) -> DataFrame:
        return profile.profile_nulls({name: self.tables[name] for name in RAW_TABLES})

    def volumes(self) -> DataFrame:
        return profile.volumes(
            self.users, self.timings, self.sales, self.tables["products"]
        )

    def orders_per_user(self) -> DataFrame:
        return _describe_with_frequency_threshold(self.users)

    def orders_per_user_bins(self) -> DataFrame:
        light_users = self.users.filter(col("value") <= FEW_ORDERS)
        full_histogram, truncated_histogram = run_concurrently(
            self.tables.spark,
            partial(histogram, self.users, WIDE_BINS),
            partial(histogram, light_users, FEW_ORDERS),
        )
        return full_histogram.select(lit("all").alias("scope"), "*").union(
            truncated_histogram.select(lit(f"up_to_{FEW_ORDERS}"), "*")
        )

    def basket_sizes(self) -> DataFrame:
        return describe_counts(self.baskets)

    def basket_size_bins(self) -> DataFrame:
        return histogram(
            self.baskets.filter(col("value") <= USUAL_BASKET), USUAL_BASKET
        )

    def products_per_user(self) -> DataFrame:
        counts = profile.products_per_user(
            self.tables["shop_orders"], self.tables["prior_lines"]
        )
        return _describe_with_frequency_threshold(counts)

    def last_baskets(self) -> DataFrame:
        counts = profile.count_lines_per_user(
            self.tables["shop_orders"], self.tables["last_lines"]
        )
        max_recall = ratio(least("p50", lit(HOLDOUT_TOP_K)), "p50")
        return describe_counts(counts).withColumn(
            f"max_recall_at_{HOLDOUT_TOP_K}", max_recall
        )

    def order_gaps(self) -> DataFrame:
        conditions = {
            f"within_{ACTIVE_WITHIN_DAYS}": col("value") <= ACTIVE_WITHIN_DAYS
        }
        return describe(self.timings, **conditions)

    def order_gap_bins(self) -> DataFrame:
        return histogram(self.timings, GAP_BINS)

    def active_users(self) -> DataFrame:
        n_users = count("*")
        n_active = count_if("is_active")
        return self.users.agg(
            n_users.alias("n_users"),
            n_active.alias("active_users"),
            ratio(n_active, n_users).alias("active_share"),
        )

    def reorder_rates(self) -> DataFrame:
        return profile.reorder_rates(self.sales)

    def reorder_rate_spread(self) -> DataFrame:
        overall_rate = self.sales.agg(ratio(F.sum("reorders"), F.sum("total"))).scalar()
        rates = self.reorder_rates().selectExpr("reorder_rate as value")
        return describe(rates).withColumn("overall_rate", overall_rate)

    def popularity_curve(self) -> DataFrame:
        return profile.rank_by_popularity(self.sales)

    def concentration(self) -> DataFrame:
        return profile.concentration(self.sales)

    def popularity_bins(self) -> DataFrame:
        log_counts = profile.filter_sold_products(self.sales).select(
            log1p("purchases").alias("value")
        )
        return histogram(log_counts, WIDE_BINS, _LOG_TOLERANCE)

    def weekdays(self) -> DataFrame:
        counts = profile.count_orders_by(self.timings, "order_dow")
        return counts.select(
            "order_dow", weekday_name("order_dow").alias("weekday"), "n_orders"
        )

    def hours(self) -> DataFrame:
        return profile.count_orders_by(self.timings, "order_hour_of_day")

    def departments(self, n: int = TOP_DEPARTMENTS_LIMIT) -> DataFrame:
        products = products_enriched(self.tables.spark, self.tables.folder)
        return profile.best_selling_groups(self.sales, products, "department", n)


SECTIONS = (
    Study.order_gaps,
    Study.reorder_rate_spread,
    Study.popularity_curve,
    Study.products_per_user,
    Study.nulls,
    Study.volumes,
    Study.orders_per_user,
    Study.orders_per_user_bins,
    Study.basket_sizes,
    Study.basket_size_bins,
    Study.last_baskets,
    Study.order_gap_bins,
    Study.active_users,
    Study.reorder_rates,
    Study.concentration,
    Study.popularity_bins,
    Study.weekdays,
    Study.hours,
    Study.departments,
)

# Maps each summary metric to its source (section, column).
SUMMARY_METRICS = {
    "n_users": ("volumes", "n_users"),
    "n_products": ("volumes", "n_products"),
    "n_lines": ("volumes", "n_lines"),
    "sparsity": ("volumes", "sparsity"),
    "frequent_users": ("orders_per_user", f"at_least_{FREQUENT}"),
    "frequent_products": ("concentration", f"at_least_{FREQUENT}"),
    "active_users": ("active_users", "active_users"),
    "reorder_rate": ("reorder_rate_spread", "overall_rate"),
    "top_tenth_share": ("concentration", "top_share"),
    "median_last_basket": ("last_baskets", "p50"),
}


def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each report section as a table and return the single-row ``summary``."""
    out_dir = out_dir or new_scratch_path(spark, "exploration")
    analysis = Study(spark, data_dir)
    shared_dfs = (analysis.sales, analysis.baskets, analysis.users, analysis.timings)
    analysis.sales, analysis.baskets, analysis.users, analysis.timings = (
        run_concurrently(spark, *(partial(materialize, df) for df in shared_dfs))
    )

    def write(section) -> tuple[str, DataFrame]:
        return section.__name__, write_table(
            section(analysis), f"{out_dir}/{section.__name__}"
        )

    section_dfs = dict(
        run_concurrently(spark, *(partial(write, section) for section in SECTIONS))
    )
    metrics = [
        section_dfs[section].select(column).scalar().alias(name)
        for name, (section, column) in SUMMARY_METRICS.items()
    ]
    return write_table(
        spark.range(1, numPartitions=1).select(*metrics), f"{out_dir}/summary"
    )


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw table's size and the null count and null rate of each column."""
    return Study(spark, data_dir).nulls()


def volume_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users, orders, products and order lines, and compute user-item matrix sparsity."""
    return Study(spark, data_dir).volumes()


def orders_per_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for orders per user, including the number of frequent users."""
    return Study(spark, data_dir).orders_per_user()


def orders_per_user_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of orders per user, with and without the heaviest users."""
    return Study(spark, data_dir).orders_per_user_bins()


def basket_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the number of products per order."""
    return Study(spark, data_dir).basket_sizes()


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of basket sizes, excluding unusually large baskets."""
    return Study(spark, data_dir).basket_size_bins()


def products_per_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the number of distinct products purchased per user."""
    return Study(spark, data_dir).products_per_user()


def last_basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the held-out last orders' sizes, which bound recall@k."""
    return Study(spark, data_dir).last_baskets()


def order_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the days between orders, including how many gaps are within the activity window."""
    return Study(spark, data_dir).order_gaps()


def order_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the days between orders."""
    return Study(spark, data_dir).order_gap_bins()


def active_user_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who are active based on their latest order gap, and so eligible for serving."""
    return Study(spark, data_dir).active_users()


def reorder_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each product's purchases that were reorders."""
    return Study(spark, data_dir).reorder_rates()


def reorder_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall reorder rate and summary statistics for the per-product rates."""
    analysis = Study(spark, data_dir)
    analysis.sales = materialize(analysis.sales)
    return analysis.reorder_rate_spread()


def popularity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by purchase count to show the long tail."""
    return Study(spark, data_dir).popularity_curve()


def popularity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales share of the top 10% of products and the number of frequent products."""
    return Study(spark, data_dir).concentration()


def log_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of log-transformed purchase counts per product."""
    return Study(spark, data_dir).popularity_bins()


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per day of the week."""
    return Study(spark, data_dir).weekdays()


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per hour of the day."""
    return Study(spark, data_dir).hours()


def top_departments(
    spark: SparkSession, data_dir: str, n: int = TOP_DEPARTMENTS_LIMIT
) -> DataFrame:
    """Return the top ``n`` departments by number of order lines."""
    return Study(spark, data_dir).departments(n)


def products_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the product catalogue with aisle and department names."""
    tables = Tables(spark, data_dir)
    return profile.enrich_products(
        tables["products"], tables["aisles"], tables["departments"]
    )


def _describe_with_frequency_threshold(counts: DataFrame) -> DataFrame:
    return describe_counts(counts, **{f"at_least_{FREQUENT}": col("value") >= FREQUENT})
