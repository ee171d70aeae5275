"""Daily cash flows per account, from a stream of fund transactions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators import loads
from tallyhouse.plans.assets.flows import classify_transactions, sum_gross_amount
from tallyhouse.settings import RELOAD_DAYS
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import Landing, start

CASHFLOWS = "streamed_cashflows"
LEDGER = "streamed_transactions"


def stream_cashflows(
    landing: Landing, feeds: Feeds, warehouse: Warehouse, reload_days: int = RELOAD_DAYS
) -> StreamingQuery:
    """Maintain daily cash flows. Transactions over ``reload_days`` late are counted but excluded from the amounts.

    Lateness is based on each row's arrival timestamp rather than a watermark, so it is independent of batching.
    """
    process_batch = partial(
        apply_transactions, market_rates=feeds["market_rates"], reload_days=reload_days
    )
    return start(
        landing.read(warehouse.spark, "fund_transactions"),
        process_batch,
        landing,
        warehouse,
        CASHFLOWS,
    )


def apply_transactions(
    batch: DataFrame, warehouse: Warehouse, market_rates: DataFrame, reload_days: int
) -> None:
    """Append new transactions to the ledger, then recompute daily totals for the affected weeks.

    Both steps are idempotent, so replaying the batch recovers from a failure between them.
    """
    week_start = F.trunc("transaction_date", "week")
    ledger, cashflows = (
        warehouse.table(name, partition_by=week_start) for name in (LEDGER, CASHFLOWS)
    )
    is_too_late = F.coalesce(
        F.datediff("created_ts", "transaction_date") > reload_days, F.lit(False)
    )
    entries = warehouse.stamp(
        classify_transactions(batch, market_rates).withColumn("too_late", is_too_late),
        LEDGER,
    )

    with loads.touched_partitions(ledger, entries) as (entries, weeks):
        ledger.append(loads.missing_rows(ledger, entries, ["transaction_id"], weeks))
    cashflows.replace(
        warehouse.stamp(_daily_totals(ledger.read(weeks)), CASHFLOWS), weeks
    )


def awaiting_backfill(warehouse: Warehouse) -> DataFrame:
    """Return the full ledger rows of transactions excluded as too late, for backfilling."""
    return warehouse.read(LEDGER).where("too_late")


def _daily_totals(entries: DataFrame) -> DataFrame:
    masked_entries = entries.withColumn(
        "net_amount_eur", F.when(~F.col("too_late"), F.col("net_amount_eur"))
    )
    return masked_entries.groupBy("transaction_date", "account_id").agg(
        F.count_if(~F.col("too_late")).alias("accepted_count"),
        F.count_if("too_late").alias("too_late_count"),
        sum_gross_amount("INFLOW").alias("gross_inflows_eur"),
        sum_gross_amount("OUTFLOW").alias("gross_outflows_eur"),
        (sum_gross_amount("INFLOW") - sum_gross_amount("OUTFLOW")).alias(
            "net_flows_eur"
        ),
    )
