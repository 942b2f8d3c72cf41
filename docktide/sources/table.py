"""Partitioned Parquet tables with explicit schemas and idempotent writes.

Data is modified only through Spark's table or partition overwrites, and only in directories
initialized by `Table.create`. Output derived from the rows it replaces is fully staged first, so
no data is lost if a job is killed at any point.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from docktide.functions import clock
from docktide.schemas import Schema, to_ddl
from docktide.session import cached
from docktide.sources import files

BULK_LOAD = "bulk"
SHARDS = 8

_PARTITION_TYPES: Schema = {"month": "int", "shard": "int", "load_id": "string"}

Partition = Mapping[str, int | str]


@dataclass(frozen=True)
class TableSpec:
    """The name, schema and storage layout of a table.

    `partitions` may include schema columns and three generated columns: `month`, derived from the
    `dated_by` column; `shard`, a hash of the key; and `load_id`, the load that appended the row.
    `key` is both the file sort order and the merge key for `Table.upsert`. `bookkeeping` columns
    are internal to the jobs that maintain the table and hidden from readers. If multiple loads can
    write partial rows for the same record, `fold` merges them.
    """

    name: str
    schema: Schema
    partitions: tuple[str, ...] = ()
    dated_by: str | None = None
    key: tuple[str, ...] = ()
    bookkeeping: Schema = field(default_factory=dict)
    fold: Callable[[DataFrame], DataFrame] | None = None

    @property
    def stored_schema(self) -> Schema:
        """The full storage schema, with the partition columns last."""
        columns = {**self.schema, **self.bookkeeping}
        for name in self.partitions:
            columns[name] = columns.pop(name, None) or _PARTITION_TYPES[name]
        return columns


class Table:
    """A Parquet table stored at `<root>/<name>`. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{root.rstrip('/')}/{spec.name}"
        self._copy_path = f"{root.rstrip('/')}/_rewrites/{spec.name}"
        self._notes_path = f"{root.rstrip('/')}/_tables/{spec.name}"

    @property
    def day(self) -> Column:
        """The UTC date used for partitioning and retention."""
        date_col = self.spec.dated_by
        if self.spec.schema[date_col] == "date":
            return F.col(date_col)
        return clock.epoch_to_date(F.col(date_col).cast("long"))

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return files.exists(self.spark, f"{self._notes_path}.json")

    def create(self) -> "Table":
        """Create the table if it doesn't exist. Fail if its directory holds unrelated files."""
        if not self.exists():
            if not files.is_missing_or_empty(self.spark, self.path):
                raise FileExistsError(
                    f"{self.path} holds files that are not a docktide table"
                )
            self._declare(rewrite=None)
        files.make_dirs(self.spark, self.path)
        return self

    def resume(self) -> "Table":
        """Create the table if needed and complete any pending rewrite. Call before writing."""
        if rewrite := self.create()._unfinished_rewrite():
            self._write(
                self._files(self._copy_path), rewrite["mode"], rewrite["within"]
            )
            self._declare(rewrite=None)
        return self

    def note(self, name: str) -> dict:
        """Return the table metadata saved under `name`, or an empty dict if there is none."""
        return json.loads(
            files.read_text(self.spark, f"{self._notes_path}.{name}.json") or "{}"
        )

    def set_note(self, name: str, metadata: dict) -> None:
        """Save a small table metadata entry for later runs."""
        files.write_text(
            self.spark, f"{self._notes_path}.{name}.json", json.dumps(metadata)
        )

    def stored(self, leading_values: Collection[int | str] | None = None) -> DataFrame:
        """Read the rows as stored, including bookkeeping and partition columns.

        `leading_values` prunes on the first partition column; other partitions are not listed.
        """
        if rewrite := self._unfinished_rewrite():
            unchanged_df = (
                self.create()._files(self.path).filter(f"NOT ({rewrite['scope']})")
            )
            df = unchanged_df.unionByName(self._files(self._copy_path))
            return (
                df
                if leading_values is None
                else df.filter(self._in(self.spec.partitions[0], leading_values))
            )
        if leading_values is None:
            return self._files(self.path)
        matched_values = sorted(
            {*map(str, leading_values)} & {*self.partition_values()}
        )
        paths = [
            self.folder_of({self.spec.partitions[0]: value}) for value in matched_values
        ]
        return self._files(self.path, paths)

    def scan(self, leading_values: Collection[int | str] | None = None) -> DataFrame:
        """Read like `stored`, merging partial rows in months that have multiple loads."""
        df = self.stored(leading_values)
        load_counts = (
            Counter(month for month, _ in self.loads()) if self.spec.fold else {}
        )
        if not (
            multi_load_months := [
                month for month, count in load_counts.items() if count > 1
            ]
        ):
            return df
        needs_merge = F.expr(self._in("month", multi_load_months))
        merged_df = self.as_stored(self.spec.fold(df.filter(needs_merge)))
        return df.filter(~needs_merge).unionByName(merged_df)

    def read(self, since: date | None = None) -> DataFrame:
        """Read the declared columns, optionally from `since` onward with earlier months pruned."""
        if since is None:
            return self.scan().selectExpr(*self.spec.schema)
        months = [
            month
            for month in self.partition_values()
            if int(month) >= clock.to_month_key(since)
        ]
        return self.scan(months).filter(self.day >= since).selectExpr(*self.spec.schema)

    def scan_days_of(self, df: DataFrame) -> DataFrame:
        """Read the stored rows for the dates present in `df`, pruning other months."""
        month_days = (
            df.select(clock.month_key_column(self.day), self.day.cast("string"))
            .distinct()
            .collect()
        )
        date_predicate = self._in(self.spec.dated_by, [day for _, day in month_days])
        return self.scan({month for month, _ in month_days}).filter(date_predicate)

    def scan_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the stored rows, filtering each partition column to its values in `partitions`."""
        leading_values = {
            partition[self.spec.partitions[0]] for partition in partitions
        }
        return self.stored(leading_values).filter(self._scope_of(partitions))

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partitions that the rows of `df` belong to."""
        partition_cols = (F.col(name).cast("string") for name in self.spec.partitions)
        rows = self._with_partitions(df).select(*partition_cols).distinct().collect()
        return [row.asDict() for row in rows]

    def folder_of(self, partition: Partition) -> str:
        """Return a partition's directory. Leading columns, such as the month alone, suffice."""
        segments = (
            f"{name}={partition[name]}"
            for name in self.spec.partitions[: len(partition)]
        )
        return "/".join((self.path, *segments))

    def partition_values(self, within: Partition | None = None) -> list[str]:
        """List the on-disk values of the first partition column, or of the one after `within`."""
        prefix = "".join(f"{name}={value}/" for name, value in (within or {}).items())
        return [values[-1] for values in self._folders(f"{prefix}*=*")]

    def loads(self) -> list[tuple[str, str]]:
        """List the leading partition value (e.g. the month) and load ID of each load directory."""
        return self._folders("*=*/load_id=*")

    def row_count(self) -> int:
        """Count the rows, reusing cached counts for months whose directories are unchanged."""
        if "month" not in self.spec.partitions or self._unfinished_rewrite():
            return self.scan().count()
        cache, months = self.note("row_counts"), self.partition_values()
        month_by_digest = {
            files.listing_digest(self.spark, self.folder_of({"month": month})): int(
                month
            )
            for month in months
        }
        if stale_months := [
            month for digest, month in month_by_digest.items() if digest not in cache
        ]:
            counts = dict(self.scan(stale_months).groupBy("month").count().collect())
            cache = {
                digest: cache.get(digest, counts.get(month_by_digest[digest], 0))
                for digest in month_by_digest
            }
            self.set_note("row_counts", cache)
        return sum(cache[digest] for digest in month_by_digest)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table in place. `df` must not read from this table."""
        self.create()._write(self._laid_out(df), "static")
        self._declare(rewrite=None)

    def replace_month(self, month: int | str, df: DataFrame) -> None:
        """Overwrite one month in place, with the same restriction as `replace`."""
        month_df = self._laid_out(df).filter(self._in("month", [month]))
        self.resume()._write(month_df, "static", {"month": month})

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append one load idempotently: a retry overwrites the previous attempt."""
        self.resume()._write(
            self._laid_out(df.withColumn("load_id", F.lit(load_id))), "dynamic"
        )

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return an exactly-once file sink writer. The stream must be the table's only writer."""
        writer = self.as_stored(stream_df).writeStream.format("parquet")
        return writer.partitionBy(*self.spec.partitions).option(
            "path", self.create().path
        )

    def rewrite(self, df: DataFrame, within: Partition | None = None) -> None:
        """Overwrite the whole table, or the partition `within`, via a staging copy.

        Readers see the old rows until staging completes and the new rows afterwards. If `df` reads
        from this table, it must have been created after calling `resume`.
        """
        predicate = " AND ".join(
            self._in(name, [value]) for name, value in (within or {}).items()
        )
        self._through_copy(df, predicate or "true", "static", within)

    def rewrite_partitions(
        self, partitions: Collection[Partition], df: DataFrame
    ) -> None:
        """Overwrite the rows selected by `scan_partitions` via a staging copy, like `rewrite`.

        This uses dynamic partition overwrite, so `df` must not leave any selected partition empty.
        """
        self._through_copy(df, self._scope_of(partitions), "dynamic", None)

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key, rewriting only the affected partitions."""
        if not self.resume().partition_values():
            self._write(self._laid_out(df), "dynamic")
            return
        with cached(self.as_stored(df)) as updates_df:
            if partitions := self.partitions_of(updates_df):
                unchanged_df = self.scan_partitions(partitions).join(
                    updates_df, list(self.spec.key), "anti"
                )
                self.rewrite_partitions(
                    partitions, unchanged_df.unionByName(updates_df)
                )

    def _through_copy(
        self, df: DataFrame, predicate: str, mode: str, within: Partition | None
    ) -> None:
        if files.is_missing_or_empty(self.spark, self.resume().path):
            self._write(self._laid_out(df), mode)
            return
        writer = (
            self._laid_out(df)
            .write.partitionBy(*self.spec.partitions)
            .mode("overwrite")
        )
        writer.option("partitionOverwriteMode", "static").parquet(self._copy_path)
        self._declare(rewrite={"scope": predicate, "mode": mode, "within": within})
        self.resume()

    def _unfinished_rewrite(self) -> dict | None:
        text = files.read_text(self.spark, f"{self._notes_path}.json")
        if text is None:
            raise FileNotFoundError(f"there is no docktide table at {self.path}")
        metadata = json.loads(text)
        if [*metadata["columns"].items()] != [*self.spec.stored_schema.items()]:
            raise ValueError(
                f"{self.path} was created with other columns than are now declared"
            )
        return metadata.get("rewrite")

    def _declare(self, rewrite: dict | None) -> None:
        text = json.dumps({"columns": self.spec.stored_schema, "rewrite": rewrite})
        if text != files.read_text(self.spark, f"{self._notes_path}.json"):
            files.write_text(self.spark, f"{self._notes_path}.json", text)

    def _folders(self, pattern: str) -> list[tuple[str, ...]]:
        """Parse partition values from matching directories, including a pending rewrite's."""
        base_paths = (
            [self.path, self._copy_path] if self._unfinished_rewrite() else [self.path]
        )
        paths = (
            path
            for base in base_paths
            for path in files.glob_paths(self.spark, base, pattern)
        )
        split_paths = (path.split("/")[-1 - pattern.count("/") :] for path in paths)
        return sorted(
            {tuple(part.partition("=")[2] for part in parts) for parts in split_paths}
        )

    def _files(
        self, base_path: str, partition_paths: list[str] | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.spec.stored_schema))
        if partition_paths is None:
            return reader.parquet(base_path)
        return reader.option("basePath", base_path).parquet(*partition_paths)

    def _in(self, name: str, values: Collection[int | str]) -> str:
        """Build an `IN` predicate as a SQL string, since `Column.isin` calls the JVM per value."""
        sql_type = self.spec.stored_schema[name]
        literals = sorted(f"CAST({str(value)!r} AS {sql_type})" for value in {*values})
        return f"{name} IN ({', '.join(literals)})" if literals else "false"

    def _scope_of(self, partitions: Collection[Partition]) -> str:
        predicates = (
            self._in(name, [p[name] for p in partitions])
            for name in self.spec.partitions
        )
        return " AND ".join(predicates)

    def _with_partitions(self, df: DataFrame) -> DataFrame:
        if "month" in self.spec.partitions:
            df = df.withColumn("month", clock.month_key_column(self.day))
        if "shard" in self.spec.partitions:
            df = df.withColumn(
                "shard", F.pmod(F.xxhash64(*self.spec.key), F.lit(SHARDS))
            )
        return df

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the storage schema. Bookkeeping columns and `load_id` are optional."""
        df = self._with_partitions(df)
        exprs = {
            **dict.fromkeys(self.spec.bookkeeping, "NULL"),
            "load_id": f"'{BULK_LOAD}'",
        }
        exprs.update((name, name) for name in (*df.columns, *self.spec.schema))
        columns = self.spec.stored_schema.items()
        return df.selectExpr(
            *(
                f"CAST({exprs[name]} AS {sql_type}) AS {name}"
                for name, sql_type in columns
            )
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Partition and sort rows for writing.

        Loads are large and arrive in time order, so they are written without a shuffle. Other rows
        are rebalanced into well-sized files, which also splits large partitions across tasks.
        """
        partition_cols = self.spec.partitions
        df = self.as_stored(df)
        if partition_cols and "load_id" not in partition_cols:
            df = df.hint("rebalance", *partition_cols)
        sort_cols = dict.fromkeys((*partition_cols, *self.spec.key))
        return df.sortWithinPartitions(*sort_cols) if self.spec.key else df

    def _write(
        self, df: DataFrame, overwrite_mode: str, within: Partition | None = None
    ) -> None:
        within = within or {}
        writer = df.drop(*within).write.partitionBy(
            *self.spec.partitions[len(within) :]
        )
        writer = writer.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(self.folder_of(within))
