"""Customer reports built from the feeds in a source directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.customers import master
from tallyhouse.sources.feeds import Feeds


def orders_customer_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all order lines with the customer attributes that were valid on each order date."""
    feeds = Feeds(spark, source_dir)
    return master.join_orders_to_customer_history(
        feeds["sales_orders"], master.build_customer_history(feeds["customer_master"])
    )
