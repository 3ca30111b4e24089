"""Output tables stored as folders of numbered, immutable Spark writes that are never deleted.

::

    fundamentals/_writes/
        write=00000000-full/...        superseded by the next full write
        write=00000001-full/...
        write=00000002-added/...       appended or upserted rows
        write=00000003-added-7/...     rows appended or upserted by micro-batch 7

The underscore hides the writes from a plain read of the table's folder, which would union them.
A write is committed once its schema file exists, so a job that fails midway leaves the table
unchanged, and a job may read the table it is updating. A table supports only one writer at a time.
Compaction rewrites only the partitions affected by upserts and references the rest under ``kept``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass, fields

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, rank
from pyspark.sql.types import StructType

from valuesieve.sources import layouts
from valuesieve.sources.filesystem import SharedPath

# RFC 4180 CSV that preserves whitespace and line breaks inside values.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# The null marker never occurs in text, so only unquoted empty fields are null and "" stays empty.
CSV_READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\ufffe", "enforceSchema": "false"}

MAX_BROADCAST_KEYS = 500_000
MAX_UPSERTS = 16
WRITE_COLUMN = "write"
_WRITE_NAME = re.compile(
    rf"{WRITE_COLUMN}=(?P<number>\d+)-(?P<kind>full|added)(?P<batch>-\d+)?"
)


def with_join_hint(keys_df: DataFrame) -> DataFrame:
    """Hint a broadcast or merge join by row count; keys compress too well to rely on file sizes."""
    return keys_df.hint(
        "broadcast" if keys_df.count() <= MAX_BROADCAST_KEYS else "merge"
    )


@dataclass(frozen=True)
class TableFolder:
    """A Parquet or CSV table at ``path``.

    With a ``key``, added rows replace all earlier rows with the same key, and a row with a null
    ``required`` column is a tombstone that deletes them. With ``newest_by``, added rows apply only
    if they are not older by those columns, so write order is irrelevant. ``cluster_by``, or
    ``buckets`` and ``sort_by``, select one of the ``layouts``.
    """

    spark: SparkSession
    path: str
    _: KW_ONLY
    key: Sequence[str] = ()
    newest_by: Sequence[str] = ()
    required: str | None = None
    partition_by: Sequence[str] = ()
    cluster_by: str | None = None
    buckets: int = 0
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TableFolder:
        """Open an existing table using the key and format it was written with."""
        table = cls(spark, path)
        return cls(
            spark, path, **table._description(table._required_writes()[-1])["layout"]
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows as read back from storage."""
        return self._write(df, "full")

    def add(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``df``, or upsert it if the table has a key, and return its rows as read back.

        A second write with the same ``batch_id`` supersedes the first.
        """
        return self._write(df, "added" if batch_id is None else f"added-{batch_id}")

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Later writes do not affect the result."""
        base_write, *delta_writes = self._required_writes()
        if self.key and delta_writes:
            df = self._upserted(self._load([base_write]), delta_writes)
        elif self.buckets and not delta_writes:
            layout = self.buckets, self.partition_by, self.sort_by
            df = layouts.read_bucketed(self.spark, base_write, self.schema(), *layout)
        else:
            df = self._load([base_write, *delta_writes])
        return self._visible(df)

    def compact(self) -> None:
        """Merge all added rows into one full write, so that reads become a plain scan again."""
        if len(writes := self._writes()) < 2:
            return
        if (
            self.partition_by
            and set(self.partition_by) <= set(self.key)
            and not self.buckets
        ):
            self._compact_touched(writes[0], writes[1:])
        else:
            self.replace(self.read().hint("rebalance", *self.partition_by))

    def compact_if_costly(self) -> None:
        """Compact if there are too many upserts, or they are so large that reads would shuffle."""
        _, *delta_writes = self._required_writes()
        if (
            len(delta_writes) > MAX_UPSERTS
            or delta_writes
            and self._load(delta_writes).count() > MAX_BROADCAST_KEYS
        ):
            self.compact()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._writes())

    def schema(self) -> StructType:
        """Return the declared schema, which is used to read all files."""
        return StructType.fromJson(
            self._description(self._required_writes()[-1])["schema"]
        )

    def written_at(self) -> int:
        """Return the commit time of the latest write, in epoch milliseconds."""
        return self._schema_file(self._required_writes()[-1]).modified_at()

    def live_writes(self) -> list[str]:
        """Return the folders in the current snapshot, oldest first. Readers need no others."""
        writes = self._writes()
        return [*self._kept(writes[0]), *writes] if writes else []

    def _writes(self) -> list[str]:
        active_writes: dict[str, str] = {}
        for match in self._newest_first():
            if self._schema_file(folder := f"{self._root}/{match[0]}").exists():
                active_writes.setdefault(match["batch"] or match["number"], folder)
                if match["kind"] == "full":
                    break
        return sorted(active_writes.values())

    def _required_writes(self) -> list[str]:
        if writes := self._writes():
            return writes
        raise FileNotFoundError(f"No finished write in {self.path}")

    @property
    def _root(self) -> str:
        return f"{self.path}/_writes"

    def _newest_first(self) -> list[re.Match]:
        names = sorted(SharedPath(self.spark, self._root).child_names(), reverse=True)
        return list(filter(None, map(_WRITE_NAME.fullmatch, names)))

    def _schema_file(self, folder: str) -> SharedPath:
        return SharedPath(self.spark, f"{folder}/_schema.json")

    def _description(self, folder: str) -> dict:
        return json.loads(self._schema_file(folder).read_text())

    def _kept(self, write: str) -> list[str]:
        return [
            f"{self._root}/{folder}"
            for folder in self._description(write).get("kept", ())
        ]

    def _partitions(self, write: str) -> dict[tuple[str, ...], str]:
        """Map each partition spec of a write to its folder, including retained partitions."""
        folders = [write]
        for column in self.partition_by:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in SharedPath(self.spark, folder).child_names()
                if name.startswith(f"{column}=")
            ]
        depth = len(self.partition_by)
        return {
            tuple(path.split("/")[-depth:]): path
            for path in (*self._kept(write), *folders)
        }

    def _compact_touched(self, base_write: str, delta_writes: Sequence[str]) -> None:
        affected = {
            partition for write in delta_writes for partition in self._partitions(write)
        }
        retained = self._partitions(base_write)
        base_df = self._scan(
            [retained.pop(partition) for partition in affected & retained.keys()],
            self.schema(),
        )
        merged_df = self._visible(self._upserted(base_df, delta_writes))
        self._write(
            merged_df.hint("rebalance", *self.partition_by),
            "full",
            sorted(retained.values()),
        )

    def _write(
        self, df: DataFrame, suffix: str, retained_paths: Sequence[str] = ()
    ) -> DataFrame:
        version = next((int(match["number"]) + 1 for match in self._newest_first()), 0)
        folder = f"{self._root}/{WRITE_COLUMN}={version:08d}-{suffix}"
        self._save(df, folder)
        layout = {
            field.name: getattr(self, field.name)
            for field in fields(self)
            if field.kw_only
        }
        retained_paths = [
            path.removeprefix(f"{self._root}/") for path in retained_paths
        ]
        metadata = {
            "schema": df.schema.jsonValue(),
            "layout": layout,
            "kept": retained_paths,
        }
        self._schema_file(folder).create_text(json.dumps(metadata))
        return self._load([folder]).drop(WRITE_COLUMN)

    def _save(self, df: DataFrame, folder: str) -> None:
        writer = df.write
        if self.cluster_by:
            writer = layouts.clustered_writer(df, self.cluster_by)
        elif self.buckets:
            writer = layouts.bucketed_writer(
                df, self.buckets, self.partition_by, self.sort_by
            )
        options = CSV_OPTIONS if self.file_format == "csv" else {}
        writer = (
            writer.format(self.file_format)
            .options(**options)
            .partitionBy(*self.partition_by)
        )
        if self.buckets:
            layouts.save_bucketed(self.spark, writer, folder)
        else:
            writer.save(folder)

    def _load(self, writes: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._description(writes[-1])["schema"])
        return self._scan([*self._kept(writes[0]), *writes], schema)

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        options = CSV_READ_OPTIONS if self.file_format == "csv" else {}
        reader = self.spark.read.format(self.file_format).options(
            basePath=self._root, **options
        )
        df = reader.schema(schema.add(WRITE_COLUMN, "string")).load(list(folders))
        return df.select(*schema.names) if self.partition_by else df

    def _visible(self, df: DataFrame) -> DataFrame:
        return (df.dropna(subset=self.required) if self.required else df).drop(
            WRITE_COLUMN
        )

    def _upserted(self, base_df: DataFrame, delta_writes: Sequence[str]) -> DataFrame:
        """Merge upserts into ``base_df``. If they are small, only rows with their keys shuffle."""
        candidates_df = self._load(delta_writes)
        key_cols = list(self.key)
        changed_keys_df = with_join_hint(candidates_df.select(*key_cols))
        if self.newest_by:
            candidates_df = candidates_df.unionByName(
                base_df.join(changed_keys_df, key_cols, "left_semi")
            )
        if self.newest_by or len(delta_writes) > 1:
            newest_first = (desc(column) for column in (*self.newest_by, WRITE_COLUMN))
            recency_rank = rank().over(
                Window.partitionBy(*key_cols).orderBy(*newest_first)
            )
            candidates_df = (
                candidates_df.withColumn("_age", recency_rank)
                .filter(col("_age") == 1)
                .drop("_age")
            )
        return (
            base_df.join(changed_keys_df, key_cols, "left_anti")
            .select(*base_df.columns)
            .unionByName(candidates_df)
        )
