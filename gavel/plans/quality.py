"""Data quality queries for the stored market tables and the sold label."""

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import audits
from gavel.plans import common
from gavel.plans.common import RULES_AT_EXPORT
from gavel.rules import SaleRules


def history_funnel(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Count all stored listings per day by outcome: sold, or the rule that excluded them from sales."""
    return audits.compute_history_funnel(common.market(spark, data_dir), rules)


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find auctions with integrity violations across listings, sightings and the item catalog."""
    return audits.find_integrity_violations(common.market(spark, data_dir))


def poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report poll coverage per hour. Missed and duplicate polls distort the sold label."""
    return audits.compute_poll_coverage(common.market(spark, data_dir).sightings)


def doubtful_sold_labels(
    spark: SparkSession, data_dir: str, rules: SaleRules = RULES_AT_EXPORT
) -> DataFrame:
    """Find listings labelled sold that may have expired during a polling gap."""
    return audits.find_unconfirmed_sales(common.market(spark, data_dir), rules)


def silver_rounding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buyouts that would be off by one silver if loaded with floating-point arithmetic."""
    return audits.find_silver_rounding_errors(common.feed(spark, data_dir))
