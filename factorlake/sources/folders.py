"""List a landing directory through Hadoop and read its files with Spark data sources, regardless of file name.

The listing is exposed as a *manifest*, a DataFrame that can be filtered or joined to prune files before any is opened.
All I/O uses the session's Hadoop configuration, so the directory can be on any file system Spark can read.

Spark skips empty files and treats names starting with a dot or underscore as hidden, which affects index symbols such
as ``.SPX``. To include them, hidden directories are passed to the reader explicitly, hidden files are aliased in a
``viewfs`` mount table scoped to a single read, and empty files are added from the manifest.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorlake.session import with_settings
from factorlake.sources.files import HadoopPath, escape_glob
from factorlake.sources.tables import empty_table

log = logging.getLogger(__name__)

# Paths used by Hadoop, Spark, Hive, Delta Lake and this library for uncommitted output and internal metadata.
_STAGING_PATTERN = re.compile(
    r"(?:\A|/)(?:_temporary|__magic|\.spark-staging-[^/]*|\.hive-staging[^/]*|_spark_metadata|_delta_log"
    r"|_staging-[0-9a-f]{32}|_journal)/|\._COPYING_\Z"
)
_HIDDEN_FILE_PATTERN = re.compile(r"(?:\A|/)(?:\.[^/]*|_[^/=]*)\Z")
_LAST_HIDDEN_FOLDER_PATTERN = re.compile(r"(?:.*/)?(?:\.[^/]*|_[^/=]*)(?=/)", re.DOTALL)
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class Folder:
    """A recursive listing of files under ``path`` ending in ``suffix`` (case-insensitive). ``path`` may be a file.

    ``entries`` restricts the listing to the given files and subdirectories of ``path``.

    Attributes:
        paths: File paths relative to the root directory.
        skipped: Paths excluded because they are in a staging directory or are still being copied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        suffix: str = "",
        entries: Sequence[str] = ("",),
    ) -> None:
        root = HadoopPath(spark, path)
        if not root.exists():
            raise FileNotFoundError(path)
        if root.is_file():
            root, entries = root.parent, [root.name]
        self._spark = spark
        self._root = root
        self._suffix = suffix
        self._entries = [entry for entry in entries if (root / entry).exists()]
        all_paths = [
            name
            for entry in self._entries
            for name in root.leaves(entry)
            if name.lower().endswith(suffix)
        ]
        self.paths = [name for name in all_paths if not _STAGING_PATTERN.search(name)]
        self.skipped = [name for name in all_paths if _STAGING_PATTERN.search(name)]
        if self.skipped:
            log.warning(
                "Skipping %d unfinished files in %s, such as %s",
                len(self.skipped),
                path,
                self.skipped[0],
            )

    def manifest(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Return a DataFrame with one ``relative_path`` row for each of ``paths`` (default: all files)."""
        path_array = pa.array(self.paths if paths is None else paths, pa.string())
        return self._spark.createDataFrame(pa.table({"relative_path": path_array}))

    def scan(
        self,
        source: str,
        schema: StructType,
        paths: Sequence[str] | None = None,
        **options: object,
    ) -> DataFrame:
        """Read ``paths`` (default: all files) with the given Spark data source and add a ``relative_path`` column."""
        input_paths = self.paths if paths is None else paths
        if not input_paths:
            return empty_table(self._spark, schema).withColumn(
                "relative_path", F.lit(None).cast("string")
            )
        direct_paths = [
            name for name in input_paths if not _HIDDEN_FILE_PATTERN.search(name)
        ]
        if paths is None:
            hidden_dirs = {
                match[0]
                for name in direct_paths
                if (match := _LAST_HIDDEN_FOLDER_PATTERN.match(name))
            }
            direct_paths = (
                [*self._entries, *sorted(hidden_dirs)] if direct_paths else []
            )
            options["pathGlobFilter"] = "*" + "".join(
                f"[{char}{char.upper()}]" for char in self._suffix
            )

        root = self._root.qualified().rstrip("/")
        mount_table = f"m{uuid.uuid4().hex}"
        mounts = {
            name.encode().hex() + self._suffix: name
            for name in input_paths
            if _HIDDEN_FILE_PATTERN.search(name)
        }
        options |= self._mounts(mount_table, mounts)
        locations = [escape_glob(f"{root}/{name}") for name in direct_paths] + [
            f"viewfs://{mount_table}/{alias}" for alias in mounts
        ]
        reader = (
            self._spark.read.format(source)
            .schema(schema)
            .options(recursiveFileLookup=True, **options)
        )
        # Cap listing parallelism: by default Spark launches one task per path, up to 10,000, just to get file sizes.
        with with_settings(
            self._spark,
            {
                _LISTING_PARALLELISM_KEY: str(
                    self._spark.sparkContext.defaultParallelism
                )
            },
        ):
            return reader.load(locations).withColumn(
                "relative_path", self._relative_path(mount_table)
            )

    def contents(self, manifest: DataFrame | None = None) -> DataFrame:
        """Return ``relative_path, modified_at, content`` for the files in ``manifest`` (default: all files).

        Only the selected files are opened, once per job. Empty files are not opened and have a null ``modified_at``.
        """
        paths = None if manifest is None else collect_paths(manifest)
        files = self.scan("binaryFile", self.binary_schema(), paths)
        empty_files = self.manifest(paths).join(
            files.select("relative_path"), "relative_path", "left_anti"
        )
        non_empty_files = files.select(
            "relative_path", F.col("modificationTime").alias("modified_at"), "content"
        )
        return non_empty_files.unionByName(
            empty_files.withColumn("content", F.lit(b"")), allowMissingColumns=True
        )

    @staticmethod
    def binary_schema() -> StructType:
        """Return the schema of Spark's ``binaryFile`` source, which opens a file only if ``content`` is selected."""
        return StructType.fromDDL(
            "path string, modificationTime timestamp, length long, content binary"
        )

    def _mounts(self, mount_table: str, mounts: Mapping[str, str]) -> dict[str, str]:
        return {
            f"fs.viewfs.mounttable.{mount_table}.link./{alias}": (
                self._root / name
            ).uri()
            for alias, name in mounts.items()
        }

    def _relative_path(self, mount_table: str) -> Column:
        uri = F.col("_metadata.file_path")
        abs_path = F.url_decode(
            F.replace(
                F.regexp_replace(uri, "^[^:/]+:(//[^/]*)?", ""),
                F.lit("+"),
                F.lit("%2B"),
            )
        )
        direct_path = F.substr(
            abs_path, F.lit(len(self._root.absolute().rstrip("/")) + 2)
        )
        mounted_path = F.unhex(F.regexp_extract(abs_path, "^/([0-9a-f]+)", 1)).cast(
            "string"
        )
        return F.when(
            uri.startswith(f"viewfs://{mount_table}/"), mounted_path
        ).otherwise(direct_path)


def collect_paths(manifest: DataFrame) -> list[str]:
    """Collect a manifest's distinct paths, sorted. This is safe because Spark also keeps listings on the driver."""
    return sorted(
        manifest.select("relative_path")
        .distinct()
        .toArrow()["relative_path"]
        .to_pylist()
    )
