"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """Incrementally updates tables from a stream of one landing table.

    All state is stored in tables. There is no watermark, so late-arriving rows are still processed.

    Attributes:
        source: The name of the source landing table.
        arrival_order: The source column that reflects the usual arrival order of rows.
    """

    source: str
    arrival_order: str

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before its batches reach :meth:`process`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    def start(
        self, stream_df: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Process available data and stop, or trigger at the interval ``every``, e.g. '1 minute'."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self.process)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=checkpoint)
