"""Shared streaming helpers for applying each micro-batch to a state folder exactly once."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flocklens.operators.replies import CALL_KEY
from flocklens.operators.skew import anti_join, semi_join
from flocklens.sources.state import StateTransaction, StateFolder


def start_state_stream(
    stream: DataFrame,
    state: StateFolder,
    name: str,
    update: Callable[[StateTransaction, DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
    methods: Sequence[str] = (),
) -> StreamingQuery:
    """Start a query that applies ``update`` to each micro-batch and commits a new state version.

    ``every`` is a trigger interval such as '5 minutes'; without it the query processes all
    available data and stops. The batch id is committed atomically with the tables, so replaying a
    batch after a failure is idempotent. For raw response streams, ``methods`` filters by API
    method; once a batch has been committed, batches with no matching rows are skipped.
    """
    if methods:
        stream = stream.filter(F.col("method").isin(*methods))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        def apply_update(txn: StateTransaction) -> None:
            update(txn, batch)
            txn.last_batches[name] = batch_id

        last_batch_id = state.current().last_batches.get(name, -1)
        if methods and last_batch_id >= 0 and batch.isEmpty():
            return
        if batch_id > last_batch_id:
            # Start a new transaction per attempt, since Spark requires each to consume the batch.
            state.apply(name, {"update": apply_update}, settings=uuid4())
        else:
            # Stateful operators must still process the replayed rows to rebuild their own state.
            batch.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{state.folder}/checkpoints/{name}")
        .trigger(**trigger)
        .foreachBatch(apply_batch)
        .start()
    )


class ResponseLog:
    """An append-only log of a stream's parsed replies for one API method, partitioned by scan.

    A scan can span batches and a retry can supersede a reply long after it arrived, so the stream
    needs this history. It reads only the partitions of scans that a batch can affect.
    """

    def __init__(
        self, txn: StateTransaction, table: str, new_replies: DataFrame
    ) -> None:
        self._run = txn
        self._table = table
        self._overtaken = f"{table}_overtaken"
        self.new = txn.append(
            table, new_replies.filter("scan_id IS NOT NULL"), "scan_id"
        )
        self.first_scan: int | None = self.new.select(F.min("scan_id")).first()[0]
        self._recent = txn.since(table, self.first_scan)
        # Retries are rare, so record superseded ids once to avoid shuffling the payloads.
        self._just_overtaken = txn.append(
            self._overtaken, self._find_overtaken(), "scan_id"
        )

    def all_replies(self) -> DataFrame:
        """Return all non-superseded replies. A reply delivered in two batches appears twice."""
        return anti_join(
            self._run[self._table], self._run[self._overtaken], ["response_id"], salts=1
        )

    def replies_since(self, first_scan: int | None) -> DataFrame:
        """Return non-superseded replies from ``first_scan`` onward, or no rows if it is None."""
        logs = (
            self._run.since(table, first_scan)
            for table in (self._table, self._overtaken)
        )
        return anti_join(*logs, ["response_id"], salts=1)

    def touched(self) -> DataFrame:
        """Return the new replies and the now-stale replies that they superseded."""
        return self.new.union(
            semi_join(self._recent, self._just_overtaken, ["response_id"], salts=1)
        )

    def _find_overtaken(self) -> DataFrame:
        call_window = Window.partitionBy(*CALL_KEY)
        is_superseded = F.col("response_id") < F.max("response_id").over(call_window)
        return (
            self._recent.selectExpr(*CALL_KEY, "response_id", "false AS is_new")
            .union(self.new.selectExpr(*CALL_KEY, "response_id", "true"))
            .withColumn(
                "matters", is_superseded & F.bool_or("is_new").over(call_window)
            )
            .filter("matters")
            .select("scan_id", "response_id")
        )
