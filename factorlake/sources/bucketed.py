"""A Parquet table bucketed and sorted by its join keys to avoid a shuffle on joins."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from factorlake.functions.columns import quoted
from factorlake.session import get_shuffle_partitions
from factorlake.sources.files import HadoopPath


class BucketedTable:
    """An external catalog table at ``path``, bucketed by all of ``keys`` to avoid skew from any single company.

    Spark reads the bucket spec only from its catalog, which may not outlive the session. The schema and bucket count
    are therefore also stored in a sidecar metadata file, which later sessions use to re-register the table.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self._spark, self._keys = spark, list(keys)
        self._location = HadoopPath(spark, path).qualified()
        self._note = HadoopPath(spark, path) / "_layout.json"
        self.name = (
            f"factorlake_{hashlib.sha256(self._location.encode()).hexdigest()[:24]}"
        )

    def overwrite(self, df: DataFrame, num_buckets: int | None = None) -> None:
        """Overwrite the table with one sorted file per bucket. Defaults to one bucket per shuffle partition."""
        num_buckets = num_buckets or get_shuffle_partitions(self._spark)
        writer = (
            df.repartition(num_buckets, *self._keys)
            .write.bucketBy(num_buckets, self._keys)
            .sortBy(self._keys)
        )
        writer.saveAsTable(
            self.name, format="parquet", mode="overwrite", path=self._location
        )
        columns_ddl = ", ".join(f"{quoted(name)} {dtype}" for name, dtype in df.dtypes)
        self._note.write_json({"columns": columns_ddl, "buckets": num_buckets})

    def read(self) -> DataFrame:
        """Return a bucketed scan of the current files. Raises ``FileNotFoundError`` if the write never completed."""
        metadata = self._note.read_json()
        keys = ", ".join(map(quoted, self._keys))
        location = self._location.replace("\\", "\\\\").replace("'", "\\'")
        # The table is external, so this drops only the catalog entry and leaves the data intact.
        self._spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self._spark.sql(
            f"CREATE TABLE {self.name} ({metadata['columns']}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {metadata['buckets']} BUCKETS LOCATION '{location}'"
        )
        return self._spark.table(self.name)
