"""A persistent cache of decoded landing-table rows, so that each row is parsed only once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, year

from equipoise.sources.partitioned_table import PartitionedTable
from equipoise.sources.scratch import materialize


class DecodedTable:
    """Stores one narrow decoded row per processed raw row, including late-arriving rows.

    Rows are identified by ``keys``, which must include ``fetched_at``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._table = PartitionedTable(spark, path, f"{schema}, year int", "year")
        self._keys = list(keys)

    def read(self) -> DataFrame:
        """Read a snapshot of the decoded rows."""
        return self._table.read().drop("year")

    def unseen(self, raw_df: DataFrame) -> DataFrame:
        """Return the raw rows that have not been decoded yet.

        An anti join on the key columns finds the new rows. The large payload columns are then
        read only for the ``fetched_at`` range of those rows.
        """
        if not self._table.stored_partitions():
            return raw_df
        new_keys = (
            raw_df.select(*self._keys)
            .distinct()
            .join(self.read(), self._keys, "left_anti")
        )
        new_keys = materialize(new_keys, "unseen")
        bounds = new_keys.agg(
            *(fn("fetched_at").cast("string") for fn in (F.min, F.max))
        ).first()
        in_range = col("fetched_at").between(
            *(lit(ts).cast("timestamp_ntz") for ts in bounds)
        )
        return raw_df.filter(in_range).join(new_keys, self._keys, "left_semi")

    def append(self, decoded_df: DataFrame) -> None:
        """Append the decoded form of the rows returned by :meth:`unseen`."""
        self._table.append(decoded_df.withColumn("year", year("fetched_at")))
