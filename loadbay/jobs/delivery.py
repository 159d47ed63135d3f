"""Deliver a warehouse table's partitions to subscribed customers.

Subscriptions are processed in batches: one scan, pruned to the pending partitions, fans each row
out to every subscription whose filter it matches. Filters are SQL strings that only Spark's planner
can compile, so subscriptions are fetched to the driver, a bounded number per batch.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import StrEnum
from functools import reduce
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from loadbay.functions.names import quote_table
from loadbay.operators.subscriptions import is_due, filter_active_subscriptions
from loadbay.operators.versions import Versioning, latest_per_key
from loadbay.plans import PARTITION_COLUMN
from loadbay.warehouse import Warehouse
from loadbay.workspace import checkpoint

log = logging.getLogger(__name__)

SUBSCRIPTIONS_PER_PASS = 64
RECEIPTS_TABLE = "delivery_receipts"

_RECEIPT_KEY = ["subscription_id", PARTITION_COLUMN]


class DeliveryMode(StrEnum):
    """Write mode for a subscriber's copy. Values match the ``sync_config`` column."""

    APPEND = "append"
    UPSERT = "upsert"
    TRUNCATE = "truncate"


@dataclass(frozen=True)
class _PendingDelivery:
    """The partitions pending delivery for one subscription."""

    subscription_id: int
    customer_id: int
    row_filter: str | None
    partitions: list[str]

    def only(self, partition: str | None) -> _PendingDelivery:
        return replace(
            self, partitions=[partition] if partition in self.partitions else []
        )

    def wants_row(self) -> Column:
        return col(PARTITION_COLUMN).isin(self.partitions) & expr(
            self.row_filter or "true"
        )

    def address(self) -> Column:
        return struct(
            lit(self.subscription_id).cast("bigint").alias("subscription_id"),
            lit(self.customer_id).cast("bigint").alias("customer_id"),
        )


class Delivery:
    """Maintains subscriber copies of ``database.table`` for one delivery mode.

    Each subscriber has its own partition in :attr:`copies`, exposed as view ``subscription_<id>``.
    Receipts are written after the data and delivery is idempotent, so an interrupted run creates no
    duplicates. Filters run with the job's privileges and must come from staff.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        rows: DataFrame,
        database: str,
        table: str,
        mode: DeliveryMode | str,
        versioning: Versioning = Versioning(),
    ) -> None:
        self._warehouse = warehouse
        self._mode = DeliveryMode(mode)
        self._versioning = versioning
        self._labels = rows.select(PARTITION_COLUMN).distinct()
        self._rows = (
            rows.filter(versioning.has_key())
            if self._mode is DeliveryMode.UPSERT
            else rows
        )
        self._is_ours = (
            (col("db_name") == database)
            & (col("table_name") == table)
            & (col("sync_config") == self._mode)
        )
        self.receipts = warehouse.table(RECEIPTS_TABLE).create(
            "subscription_id bigint, customer_id bigint, partition_date string, row_num bigint"
        )
        self.copies = warehouse.table(f"{database}_{table}_{self._mode}").create(
            f"subscription_id bigint, customer_id bigint, {rows.schema.toDDL()}",
            partition_by=(
                _RECEIPT_KEY
                if self._mode is DeliveryMode.APPEND
                else ["subscription_id"]
            ),
            # Upserts overwrite the table they read from, which requires this table option.
            options={"partitionOverwriteMode": "dynamic"},
        )

    def run(
        self, subscriptions: DataFrame, labels: Sequence[str] | None = None
    ) -> dict[int, str]:
        """Deliver every due partition that has no receipt yet.

        ``labels`` lists the partitions that are ready and defaults to all source partitions.
        Returns error messages by subscription id for those skipped because of an invalid filter.
        """
        if labels is None:
            labels = [row[0] for row in self._labels.collect()]
        pending_df = checkpoint(self._owed(subscriptions, labels))
        deliveries_df = pending_df.groupBy(
            "subscription_id", "customer_id", "row_filter"
        ).agg(collect_list(PARTITION_COLUMN).alias("partitions"))
        errors = {}
        for batch in batched(deliveries_df.toLocalIterator(), SUBSCRIPTIONS_PER_PASS):
            errors |= self._serve([_PendingDelivery(*row) for row in batch], pending_df)
        for subscription_id, error in errors.items():
            log.warning(
                "subscription %s has an invalid filter: %s", subscription_id, error
            )
        return errors

    def _owed(self, subscriptions: DataFrame, labels: Sequence[str]) -> DataFrame:
        ready_partitions = lit(list(labels)).cast("array<string>")
        return (
            filter_active_subscriptions(subscriptions)
            .filter(self._is_ours)
            .withColumn(PARTITION_COLUMN, explode(F.filter(ready_partitions, is_due)))
            .join(self.receipts.read(), _RECEIPT_KEY, "left_anti")
            .select(*_RECEIPT_KEY, "customer_id", "row_filter")
        )

    def _serve(
        self, batch: list[_PendingDelivery], pending_df: DataFrame
    ) -> dict[int, str]:
        """Deliver a batch, skipping invalid filters. Some filters only fail at execution time."""
        errors = {
            d.subscription_id: e
            for d in batch
            if (e := _capture_error(lambda: self._fan_out([d])))
        }
        batch = [
            delivery for delivery in batch if delivery.subscription_id not in errors
        ]
        try:
            self._deliver(batch, pending_df)
        except (PySparkException, Py4JJavaError):
            runtime_errors = {
                d.subscription_id: e for d in batch if (e := self._fault_of(d))
            }
            if not runtime_errors:
                raise
            errors |= runtime_errors
            self._deliver(
                [d for d in batch if d.subscription_id not in runtime_errors],
                pending_df,
            )
        return errors

    def _fault_of(self, delivery: _PendingDelivery) -> str | None:
        """Run one filter and return its error, if any. Raise if the unfiltered scan also fails."""
        error = _capture_error(lambda: self._fan_out([delivery]).count())
        if error:
            unfiltered_df = self._fan_out([replace(delivery, row_filter=None)])
            unfiltered_df.write.save(format="noop", mode="append")
        return error

    def _deliver(self, batch: list[_PendingDelivery], pending_df: DataFrame) -> None:
        if not batch:
            return
        in_batch = col("subscription_id").isin(
            [delivery.subscription_id for delivery in batch]
        )
        counts_df = (
            self._fan_out(batch).groupBy(*_RECEIPT_KEY).agg(count("*").alias("row_num"))
        )
        receipts_df = checkpoint(
            pending_df.filter(in_batch)
            .join(counts_df, _RECEIPT_KEY, "left")
            .fillna({"row_num": 0})
        )
        output_df = self._new_contents(batch, in_batch, receipts_df)
        # Upsert rows are already evenly distributed by key, and a batch writes few partitions.
        self.copies.overwrite_touched(
            output_df, gather=self._mode is not DeliveryMode.UPSERT
        )
        for delivery in batch:
            self._create_view(delivery.subscription_id)
        self.receipts.append(receipts_df)

    def _new_contents(
        self, batch: list[_PendingDelivery], in_batch: Column, receipts_df: DataFrame
    ) -> DataFrame:
        """Return the rows to write, equivalent to delivering the pending partitions in order."""
        if self._mode is DeliveryMode.APPEND:
            return self._fan_out(batch)
        if self._mode is DeliveryMode.UPSERT:
            versions_df = self._fan_out(batch).unionByName(
                self.copies.read().filter(in_batch)
            )
            order_by = [col(PARTITION_COLUMN), *self._versioning.order()]
            keys = ["subscription_id", *self._versioning.keys]
            return latest_per_key(versions_df, keys, *order_by)
        latest_nonempty = dict(
            receipts_df.unionByName(
                self.receipts.read().filter(in_batch), allowMissingColumns=True
            )
            .filter(col("row_num") > 0)
            .groupBy("subscription_id")
            .agg(F.max(PARTITION_COLUMN))
            .collect()
        )
        return self._fan_out(
            [d.only(latest_nonempty.get(d.subscription_id)) for d in batch]
        )

    def _fan_out(self, batch: list[_PendingDelivery]) -> DataFrame:
        predicates = [delivery.wants_row() for delivery in batch]
        recipients = array(
            *(when(pred, d.address()) for pred, d in zip(predicates, batch))
        )
        matched_df = self._rows.filter(reduce(operator.or_, predicates))
        return matched_df.select(inline(array_compact(recipients)), "*")

    def _create_view(self, subscription_id: int) -> None:
        view = self._warehouse.qualify(
            f"subscription_{subscription_id}".replace("-", "minus_")
        )
        self._warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {quote_table(view)} AS "
            f"SELECT * EXCEPT (subscription_id, customer_id) FROM {quote_table(self.copies.name)} "
            f"WHERE subscription_id = {subscription_id}"
        )


def _capture_error(func: Callable[[], object]) -> str | None:
    try:
        func()
    except Py4JJavaError as error:
        return error.java_exception.toString().splitlines()[0]
    except PySparkException as error:
        return (str(error).strip() or repr(error)).splitlines()[0]
    return None
