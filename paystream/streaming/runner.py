"""Starting and finishing streaming queries.

Each job keeps its checkpoint under the shared folder
(``spark.checkpoint.dir``), so a stopped job resumes where it stopped.
``available_now`` processes everything present and stops - the way to run
a stream as a scheduled batch, and the way tests drive streams.
"""

from __future__ import annotations

import logging

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def late_rows(query: StreamingQuery) -> int:
    """Rows that ``query`` dropped because they arrived behind its watermark.

    Covers the batches in the query's recent progress, whose number is
    ``spark.sql.streaming.numRecentProgressUpdates``.
    """
    return sum(step.numRowsDroppedByWatermark for batch in query.recentProgress for step in batch.stateOperators)


def run(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
        processing_time: str | None = None) -> StreamingQuery:
    """Start ``writer`` with a checkpoint; with ``available_now`` wait until it is done.

    Rows that a finished query dropped as too late are logged as a warning.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        late = late_rows(query)
        if late:
            logging.getLogger("paystream").warning("%d rows behind the watermark were dropped (%s)", late, checkpoint)
        return query
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
