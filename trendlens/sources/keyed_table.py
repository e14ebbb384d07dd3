"""A Parquet table with one row per key and atomic, versioned writes.

Every change is an ordinary Spark write to a new subfolder, committed once Spark writes its
``_SUCCESS`` marker. A *base* is a full snapshot; a *patch* holds only the rows of changed keys, so
upsert cost scales with the batch rather than the table. A large base that receives upserts is
bucketed by key, so reads shuffle only the patches. Concurrent writers are not supported.
"""

import math
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, StructType

from trendlens.operators.keyed import latest_by_key
from trendlens.operators.sizes import size_in_bytes
from trendlens.schemas import extend
from trendlens.session import BROADCAST_BYTES, BUCKET_BYTES
from trendlens.sources import files
from trendlens.sources.bucketed import read_bucketed, write_bucketed
from trendlens.sources.scratch import cached
from trendlens.sources.tables import empty_table, read_landed

# Optional boolean tombstone column in an upsert: true deletes the row's key from the table.
WITHDRAWN = "withdrawn"

# Merge patches once this many accumulate, to keep reads cheap.
MAX_PATCHES = 8

# For batches of up to this many rows, push the ids down as an IN filter to enable bucket pruning.
LISTED_KEYS = 1000

# Approximate ratio of in-memory size to Parquet size.
_COMPRESSION = 4

# A "merged" layer supersedes all patches since the base. Within a version, the order of
# precedence is base, then merged, then patch.
_PATCH, _MERGED, _BASE = _KINDS = ("patch", "merged", "base")
_FOLDER_NAME = re.compile(rf"(\d+)-({'|'.join(_KINDS)})-(\d+)-\w+")

_MARK_COMPLETE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class _Layer(NamedTuple):
    version: int
    kind: str
    buckets: int
    folder: str


class KeyedTable:
    """A versioned table stored under ``root``. It is empty, at version 0, until the first write."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, key: Sequence[str]
    ):
        self.spark = spark
        self.root = str(root)
        self.schema = schema
        self.key = list(key)
        self._listing: list[_Layer] | None = None

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache the folder listing for the table's single writer, updating it on each write."""
        previous_listing, self._listing = self._listing, self._listed_layers()
        try:
            yield
        finally:
            if previous_listing is None:
                self._listing = None

    def version(self) -> int:
        """Return the latest committed version."""
        return next((layer.version for layer in self._complete_layers()), 0)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the current or an earlier version, isolated from later writes."""
        base, patches = self._layers(version)
        base_df = self._scan(base) if base else empty_table(self.spark, self.schema)
        if not patches:
            return base_df
        changes = self._net_changes(patches)
        unchanged = base_df.join(changes, self.key, "left_anti").select(
            *self.schema.names
        )
        return unchanged.unionByName(_drop_tombstones(changes))

    def rows_for(self, batch: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows whose keys appear in ``batch``, which should be stored or cached."""
        return filter_by_keys(self.read(version), batch.select(*self.key))

    def seed(self, rows: DataFrame, input_bytes: int | None = None) -> None:
        """Overwrite the table with ``rows``, bucketing large inputs up front for later upserts.

        Pass the size of the source files as ``input_bytes`` to skip the size estimation pass.
        """
        self._write_sized(rows, self._next_version(None), input_bytes)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``, as the next version or the given later one."""
        self._write(rows, self._next_version(version), _BASE)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert or overwrite whole rows. Keys must be unique and non-null."""
        version = self._next_version(version)
        if WITHDRAWN not in rows.columns:
            rows = rows.withColumn(WITHDRAWN, F.lit(False))
        base, patches = self._layers()
        if base is None:
            with cached(_drop_tombstones(rows)) as initial_rows:
                self._write_sized(initial_rows, version)
            return
        if base.buckets == 1 and self._buckets_for(self._bytes(base)) > 1:
            self._rewrite_base(base, patches)
        elif len(patches) >= MAX_PATCHES:
            self._merge_patches(base, patches)
        self._write(rows, version, _PATCH)

    def last_change(self) -> tuple[DataFrame, DataFrame] | None:
        """Return the (removed, added) rows of the last commit, or None for a full overwrite."""
        version = self.version()
        patch = next(
            (layer for layer in self._complete_layers() if layer.kind == _PATCH), None
        )
        if patch is None or patch.version != version:
            return None
        changes = self._scan(patch)
        return self.rows_for(changes, version - 1), _drop_tombstones(changes)

    def compact(self) -> None:
        """Rewrite the current version as one Parquet folder."""
        base, patches = self._layers()
        if patches:
            self._rewrite_base(base, patches)

    def unused_folders(self) -> list[str]:
        """List obsolete folders that a retention job may delete once no reader needs them.

        The table itself never deletes files. The previous version is retained because
        ``last_change`` compares it with the current one.
        """
        version = self.version()
        used = set()
        for base, patches in (self._layers(version), self._layers(version - 1)):
            used.update([base, *patches])
        return [
            x.folder
            for x in self._listed_layers()
            if x.version <= version and x not in used
        ]

    def _merge_patches(self, base: _Layer, patches: list[_Layer]) -> None:
        """Merge the patches into one layer, or into the base once they reach half its size."""
        if 2 * self._bytes(*patches) >= self._bytes(base):
            self._rewrite_base(base, patches)
        else:
            self._write(self._net_changes(patches), patches[0].version, _MERGED)

    def _rewrite_base(self, base: _Layer, patches: list[_Layer]) -> None:
        self._write_sized(self.read(), self.version(), self._bytes(base, *patches))

    def _write_sized(
        self, rows: DataFrame, version: int, size: int | None = None
    ) -> None:
        if size is None:
            size = rows.agg(size_in_bytes(rows)).first()[0] // _COMPRESSION
        self._write(rows, version, _BASE, self._buckets_for(size))

    def _buckets_for(self, size: int) -> int:
        buckets = math.ceil(size / BUCKET_BYTES.of(self.spark))
        return (
            max(buckets, self.spark.sparkContext.defaultParallelism)
            if buckets > 2
            else 1
        )

    def _bytes(self, *layers: _Layer) -> int:
        return sum(files.folder_bytes(self.spark, layer.folder) for layer in layers)

    def _net_changes(self, patches: list[_Layer]) -> DataFrame:
        if len(patches) == 1:
            return self._scan(patches[0])
        patch_dfs = [
            self._scan(p).withColumn("_version", F.lit(p.version)) for p in patches
        ]
        all_changes = reduce(DataFrame.unionByName, patch_dfs)
        return latest_by_key(all_changes, self.key, ["_version"]).drop("_version")

    def _layers(self, version: int | None = None) -> tuple[_Layer | None, list[_Layer]]:
        """Return a version's base layer and its patches, newest first."""
        patches: list[_Layer] = []
        for layer in self._complete_layers(version):
            if layer.kind == _BASE:
                return layer, patches
            if not patches or patches[-1].kind != _MERGED:
                patches.append(layer)
        return None, patches

    def _complete_layers(self, version: int | None = None) -> Iterator[_Layer]:
        for layer in self._listed_layers():
            in_range = version is None or layer.version <= version
            if in_range and files.exists(
                self.spark, files.join_path(layer.folder, "_SUCCESS")
            ):
                yield layer

    def _listed_layers(self) -> list[_Layer]:
        layers = self._listing
        if layers is None:
            names = files.list_names(self.spark, self.root)
            layers = [
                _Layer(
                    int(match[1]),
                    match[2],
                    int(match[3]),
                    files.join_path(self.root, match[0]),
                )
                for match in filter(None, map(_FOLDER_NAME.fullmatch, names))
            ]
        return sorted(
            layers, key=lambda x: (-x.version, -_KINDS.index(x.kind), -x.buckets)
        )

    def _next_version(self, wanted: int | None) -> int:
        current = self.version()
        if wanted is not None and wanted <= current:
            raise ValueError(
                f"{self.root} is at version {current}; cannot write {wanted}"
            )
        return wanted or current + 1

    def _schema_of(self, kind: str) -> StructType:
        return (
            self.schema
            if kind == _BASE
            else extend(self.schema, **{WITHDRAWN: BooleanType()})
        )

    def _scan(self, layer: _Layer) -> DataFrame:
        schema = self._schema_of(layer.kind)
        if layer.buckets == 1:
            return read_landed(self.spark, layer.folder, schema)
        return read_bucketed(self.spark, layer.folder, schema, self.key, layer.buckets)

    def _write(
        self, rows: DataFrame, version: int, kind: str, buckets: int = 1
    ) -> None:
        folder = files.join_path(
            self.root, f"{version:010d}-{kind}-{buckets}-{uuid.uuid4().hex}"
        )
        typed_df = rows.select(
            *[F.col(f.name).cast(f.dataType) for f in self._schema_of(kind)]
        )
        if buckets == 1:
            typed_df.write.options(**_MARK_COMPLETE).parquet(folder)
        else:
            write_bucketed(typed_df, folder, self.key, buckets, **_MARK_COMPLETE)
        if self._listing is not None:
            self._listing.append(_Layer(version, kind, buckets, folder))


def filter_by_keys(stored_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``stored_df`` with ``keys``, which should also be stored or cached.

    A small key set is broadcast to avoid a shuffle. If the first key column is an integer, its
    values or their range are also pushed down as a filter to prune buckets, files and row groups.
    """
    key_name = keys.columns[0]
    is_integral = isinstance(keys.schema[key_name].dataType, IntegralType)
    key_col = F.col(key_name) if is_integral else F.lit(0)
    key_stats = keys.agg(
        size_in_bytes(keys), F.count("*"), F.min(key_col), F.max(key_col)
    )
    size, key_count, min_key, max_key = key_stats.first()
    if is_integral and key_count <= LISTED_KEYS:
        predicate = key_col.isin(
            [value for (value,) in keys.select(key_name).collect()]
        )
    else:
        predicate = key_col.between(F.lit(min_key), F.lit(max_key))
    if size <= BROADCAST_BYTES.of(keys.sparkSession):
        keys = F.broadcast(keys)
    return (
        stored_df.filter(predicate)
        .join(keys, keys.columns, "left_semi")
        .select(*stored_df.columns)
    )


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter(~F.col(WITHDRAWN)).drop(WITHDRAWN)
