"""Shared streaming job runner, with one folder for checkpoint and tables and two trigger modes."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame

from claimbook import storage
from claimbook.streaming.sources import MANIFEST


class StreamJob:
    """A streaming query and the tables that it maintains.

    The checkpoint in ``folder`` records the input for each batch ID, and table commits are
    idempotent per batch ID. A job restarted on the same folder therefore neither loses nor
    duplicates rows. There are no watermarks, because filings arrive months late and must still be
    processed. ``poll`` discovers new input for sources that can't detect it themselves.
    """

    def __init__(
        self,
        rows: DataFrame,
        folder: str,
        write_batch: Callable[[DataFrame, int], None],
        poll: Callable[[], None] = lambda: None,
        **tables: Callable[[], DataFrame],
    ):
        spark = rows.sparkSession
        checkpoint = posixpath.join(folder, "checkpoint")
        # Without the checkpoint, batch IDs would restart and be skipped as already committed.
        entries = set(map(posixpath.basename, storage.glob_paths(spark, f"{folder}/*")))
        if entries - {MANIFEST} and not storage.exists(spark, checkpoint):
            raise FileExistsError(
                f"{folder} is neither empty nor has a checkpoint to go on from"
            )
        self._tables, self._poll = tables, poll
        self._writer = (
            rows.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(write_batch)
        )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the main table."""
        self._poll()
        self._writer.trigger(availableNow=True).start().awaitTermination()
        return self.table()

    def keep_up(self, seconds: int = 60) -> None:
        """Process new input at the given trigger interval until the query is stopped or fails."""
        self._poll()
        query = self._writer.trigger(processingTime=f"{seconds} seconds").start()
        try:
            while not query.awaitTermination(seconds):
                self._poll()
        finally:
            query.stop()

    def table(self, name: str | None = None) -> DataFrame:
        """Read the current contents of the named table, defaulting to the main (first) table."""
        return self._tables[name or next(iter(self._tables))]()
