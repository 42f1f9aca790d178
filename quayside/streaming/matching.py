"""Join the order line and order streams within a time bound.

Spark's stream-stream join drops rows that fall behind its watermark, cannot flush buffered rows
when the input ends, and processes all rows of a key in one task. Each micro-batch therefore uses
a batch join instead, against a state table of the recent rows that can still be matched.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators.joins import lookup, union_all
from quayside.sources.feeds import LANDED_AT
from quayside.sources.tables import AppendTable, VersionedTable
from quayside.streaming.runner import process_available_batches

LINE_COLUMNS = ("order_id", "order_item_id", "product_id", "price", "item_landed_at")
ORDER_COLUMNS = ("order_status", "customer_id", "order_landed_at")
MATCHES_SCHEMA = (
    "order_id string, order_item_id int, product_id string, price decimal(12,2), item_landed_at timestamp, "
    "order_status string, customer_id string, order_landed_at timestamp"
)


@dataclass(frozen=True)
class LineMatcher:
    """Appends each order line to ``matches`` once per order row that landed within ``limit`` of it.

    An unmatched line is appended once with null order columns, as soon as a match is no longer
    possible. Each stream must arrive in landing order across runs, and either may run ahead of the
    other. Rows may arrive out of order within a run, because state is only evicted after all
    available input is processed. Batch IDs in ``matches`` are allocated in groups of three: one for
    the micro-batch, one for eviction at the end of a run, and one for ``release``.
    """

    matches: AppendTable
    limit: timedelta = timedelta(days=30)

    @property
    def waiting(self) -> VersionedTable:
        """State table of lines and orders recent enough to match. ``release`` skips ``settled`` lines."""
        return VersionedTable(self.matches.progress / "waiting")

    def run(self, lines: DataFrame, orders: DataFrame) -> None:
        """Process all available input from the two silver streams, then stop."""
        line_events = lines.withColumnRenamed(LANDED_AT, "item_landed_at").select(
            *LINE_COLUMNS
        )
        order_events = orders.withColumnRenamed(LANDED_AT, "order_landed_at").select(
            "order_id", *ORDER_COLUMNS
        )
        events = line_events.unionByName(
            order_events, allowMissingColumns=True
        ).withColumn("settled", F.lit(False))
        process_available_batches(
            events,
            self.matches,
            lambda batch, batch_id: self._match(batch, 3 * batch_id),
            reread=True,
        )
        self._forget()

    def release(self) -> None:
        """Flush the remaining unmatched lines to ``matches``. Call this once the input has ended."""
        self._forget()
        last_batch_id = self.waiting.mark()
        if last_batch_id is not None and last_batch_id % 3 == 1:
            state = self.waiting.read()
            self.matches.append(
                state.filter("item_landed_at IS NOT NULL AND NOT settled").drop(
                    "settled"
                ),
                last_batch_id + 1,
            )
            self._keep(
                state.withColumn("settled", F.lit(True)),
                last_batch_id + 1,
                self.waiting.parts(),
            )

    def read(self) -> DataFrame:
        return self.matches.read(at_least=StructType.fromDDL(MATCHES_SCHEMA))

    @property
    def _limit_micros(self) -> int:
        return self.limit // timedelta(microseconds=1)

    def _pair(self, lines: DataFrame, orders: DataFrame, how: str) -> DataFrame:
        """Join the line events in ``lines`` to the order events in ``orders`` within the time bound."""
        within_limit = (
            F.abs(F.unix_micros("item_landed_at") - F.unix_micros("order_landed_at"))
            <= self._limit_micros
        )
        lines = lines.filter("item_landed_at IS NOT NULL").select(
            *LINE_COLUMNS, "settled"
        )
        orders = orders.filter("order_landed_at IS NOT NULL").select(
            "order_id", *ORDER_COLUMNS
        )
        return lookup(lines, orders, "order_id", how, within_limit)

    def _keep(
        self, events: DataFrame, batch_id: int, replaced_parts: Sequence[str] = ()
    ) -> None:
        self.waiting.replace_parts(events, F.lit(batch_id), replaced_parts, batch_id)

    def _match(self, batch: DataFrame, batch_id: int) -> None:
        """Append the new matches produced by a batch, and add its rows to the state table."""
        if self.waiting.has_applied(batch_id):
            return
        state = self.waiting.read(if_absent=batch.schema)
        pairs = self._pair(batch, batch.union(state), "inner").union(
            self._pair(state, batch, "inner")
        )
        self.matches.append(pairs.drop("settled"), batch_id)
        self._keep(batch, batch_id)

    def _forget(self) -> None:
        """Evict rows behind both streams' watermarks, and append any evicted lines that never matched."""
        last_batch_id = self.waiting.mark()
        if last_batch_id is None or last_batch_id % 3:
            return
        events = self.waiting.read()
        line_time = F.unix_micros("item_landed_at")
        order_time = F.unix_micros("order_landed_at")
        max_times = events.agg(F.max(line_time), F.max(order_time)).first()
        watermark = (
            float("-inf")
            if None in list(max_times)
            else min(max_times) - self._limit_micros
        )
        is_recent = F.coalesce(line_time, order_time) >= watermark

        def union_as_events(*dfs: DataFrame) -> DataFrame:
            return union_all([events.limit(0), *dfs], allow_missing=True)

        expired_unmatched = self._pair(
            events.filter(~is_recent & ~F.col("settled")), events, "anti"
        )
        self.matches.append(
            union_as_events(expired_unmatched).drop("settled"), last_batch_id + 1
        )
        matched, unmatched = (
            self._pair(events.filter(is_recent), events, how)
            for how in ("semi", "anti")
        )
        new_state = union_as_events(
            matched.withColumn("settled", F.lit(True)),
            unmatched,
            events.filter(order_time >= watermark),
        )
        self._keep(new_state, last_batch_id + 1, self.waiting.parts())
