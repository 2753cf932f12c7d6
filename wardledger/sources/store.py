"""A store of Parquet tables with atomic multi-table commits.

Overwriting Parquet in place loses the table if the job fails midway, and can't update parent and
child tables atomically. New rows are therefore always written to a new folder, and become visible
when a JSON manifest listing each table's current folders is published:

    <root>/data/<table>-<id>/part-*.parquet
    <root>/versions/0000000007.json

A store supports one writer at a time. It never deletes data; `retired_folders` lists the folders
that can be deleted.
"""

import json
import logging
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardledger.session import run_concurrently
from wardledger.sources.files import Location
from wardledger.sources.tables import create_local_dataframe

logger = logging.getLogger(__name__)

# Tiered compaction factor: this many folders in one tier are merged into one in the next. A million
# appends thus leave fewer than fifty folders and rewrite each row at most six times.
FOLDERS_PER_JOIN = 8
# Placeholder for the store's data path in manifests, so that a store can be copied or moved.
_OWN_DATA = "<root>/data/"
_FOLDER_ID = re.compile("-[0-9a-f]{32}")


@dataclass(frozen=True)
class Written:
    """A reference to rows stored in Parquet folders, either staged or published.

    `changes` holds later upserts, which are merged on read using the latest row for each `key`.
    """

    schema: StructType
    folders: tuple[str, ...] = ()
    appends: int = 0
    key: tuple[str, ...] = ()
    changes: "Written | None" = None

    def read(self, spark: SparkSession) -> DataFrame:
        if self.folders:
            rows = spark.read.schema(self.schema).parquet(*self.folders)
        else:
            rows = create_local_dataframe(spark, [], self.schema)
        if not self.changes:
            return rows
        value_columns = [name for name in self.schema.names if name not in self.key]
        latest_row = F.max_by(F.struct("_removed", *value_columns), "_version").alias(
            "_row"
        )
        latest_changes = self.changes.read(spark).groupBy(*self.key).agg(latest_row)
        upserted = latest_changes.select(*self.key, "_row.*").where("NOT _removed")
        unchanged = rows.join(latest_changes, list(self.key), "left_anti").select(
            self.schema.names
        )
        return unchanged.union(upserted.select(self.schema.names))

    def showing(self, *columns: str) -> "Written":
        """Return a projection of the given columns, backed by the same files."""
        return replace(self, schema=StructType([self.schema[name] for name in columns]))

    def to_json(self) -> dict[str, Any]:
        changes = self.changes and self.changes.to_json()
        return vars(self) | {"schema": self.schema.jsonValue(), "changes": changes}

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> "Written":
        return cls(
            StructType.fromJson(data["schema"]),
            tuple(data["folders"]),
            data.get("appends", 0),
            tuple(data.get("key", ())),
            data.get("changes") and cls.from_json(data["changes"]),
        )


@dataclass(frozen=True)
class Append:
    """Rows to append to a table without rewriting it."""

    rows: DataFrame | Written


@dataclass(frozen=True)
class Upsert:
    """Rows to update or insert, one per `key`, without rewriting the rest of the table.

    `removed_if` names an extra boolean column; where it is true, the key is deleted.
    """

    rows: DataFrame
    key: tuple[str, ...]
    removed_if: str | None = None


# Updates by table name. A DataFrame or `Written` overwrites the table.
TableUpdates = Mapping[str, DataFrame | Written | Append | Upsert]


class TableStore:
    """The latest published tables under `root`, with job progress metadata in `notes`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(Location(spark, root))
        self._own_data = json.dumps(f"{self.root}/data/").strip('"')
        self.notes: dict[str, Any] = {}
        self._tables: dict[str, Written] = {}
        self._version = self._latest_version()
        if self._version:
            text = self._version_file(self._version).read_text()
            manifest = json.loads(text.replace(_OWN_DATA, self._own_data))
            self.notes = manifest["notes"]
            self._tables = {
                name: Written.from_json(entry)
                for name, entry in manifest["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Return the table's current snapshot, which is unaffected by later commits."""
        if name not in self:
            raise LookupError(f"No table {name!r} in {self.root}")
        return self._tables[name].read(self.spark)

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        return self._tables.get(name, Written(schema)).read(self.spark)

    def emptied(self, *names: str) -> dict[str, Written]:
        """Return updates that truncate the named tables, skipping any that don't exist."""
        return {
            name: Written(self._tables[name].schema) for name in names if name in self
        }

    def read_before_upserts(self, name: str, schema: StructType) -> DataFrame:
        """Like `read_or_empty`, but ignore upserts made since the table was last overwritten."""
        return replace(self._tables.get(name, Written(schema)), changes=None).read(
            self.spark
        )

    def new_folder(self, name: str) -> str:
        return f"{self.root}/data/{name}-{uuid.uuid4().hex}"

    def write(self, tables: TableUpdates) -> dict[str, Written]:
        """Stage the table updates concurrently without making them visible to readers."""
        writes = [partial(self._write, name, update) for name, update in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def write_apart(
        self, name: str, rows: DataFrame, condition: Column
    ) -> tuple[Written, Written]:
        """Stage the rows split by `condition` in a single write, and return (passed, failed)."""
        folder = self.new_folder(name)
        flagged = rows.withColumn("passed", condition.eqNullSafe(True))
        flagged.write.partitionBy("passed").parquet(folder)

        def get_partition(path: str) -> Written:
            folders = (path,) if Location(self.spark, path).exists() else ()
            return Written(rows.schema.toNullable(), folders)

        return get_partition(f"{folder}/passed=true"), get_partition(
            f"{folder}/passed=false"
        )

    def publish(
        self, tables: TableUpdates, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Commit the table updates and notes atomically.

        Missing tables are created. Updates to an existing table must match its schema.
        """
        new_tables = self._tables | self.write(tables)
        new_notes = self.notes | dict(notes or {})
        table_entries = {
            name: written.to_json() for name, written in new_tables.items()
        }
        draft = Location(self.spark, f"{self.root}/versions/{uuid.uuid4().hex}.draft")
        text = json.dumps({"notes": new_notes, "tables": table_entries})
        draft.write_text(text.replace(self._own_data, _OWN_DATA))
        draft.rename_to(self._version_file(self._version + 1))
        self._version, self._tables, self.notes = (
            self._version + 1,
            new_tables,
            new_notes,
        )
        logger.info(
            "Published version %d of %s, changing %s",
            self._version,
            self.root,
            [*tables],
        )

    def retired_folders(self) -> list[str]:
        """List data folders that no table or note references: superseded data and failed writes.

        They can be deleted while no job is using the store.
        """
        if not (version := self._latest_version()):
            return []
        # Notes have no fixed schema, so search the whole manifest text for the random folder ids.
        referenced_ids = set(
            _FOLDER_ID.findall(self._version_file(version).read_text())
        )
        return [
            f"{self.root}/data/{name}"
            for name in Location(self.spark, f"{self.root}/data").child_names()
            if (id_match := _FOLDER_ID.search(name))
            and id_match.group() not in referenced_ids
        ]

    def _write(
        self, name: str, update: DataFrame | Written | Append | Upsert
    ) -> Written:
        rows = update.rows if isinstance(update, Append | Upsert) else update
        delete_flag = update.removed_if if isinstance(update, Upsert) else None
        schema = StructType(
            [field for field in rows.schema if field.name != delete_flag]
        ).toNullable()
        table = self._tables.get(name, Written(schema))
        actual = schema.simpleString()
        expected = table.schema.simpleString()
        if actual != expected:
            raise TypeError(f"Table {name!r} holds {expected}, not {actual}")
        if isinstance(update, Upsert):
            metadata = {
                "_removed": rows[delete_flag] if delete_flag else False,
                "_version": self._version + 1,
            }
            new_changes = rows.select(
                *schema.names, *[F.lit(v).alias(k) for k, v in metadata.items()]
            )
            change_log = table.changes or Written(new_changes.schema.toNullable())
            return replace(
                table,
                key=update.key,
                changes=self._extend(name, change_log, new_changes),
            )
        return (
            self._extend(name, table, rows)
            if rows is not update
            else self._save(name, rows)
        )

    def _save(self, name: str, rows: DataFrame | Written) -> Written:
        if isinstance(rows, Written):
            return rows
        folder = self.new_folder(name)
        rows.write.parquet(folder)
        return Written(rows.schema.toNullable(), (folder,))

    def _extend(self, name: str, table: Written, rows: DataFrame | Written) -> Written:
        for folder in self._save(name, rows).folders:
            folders = (*table.folders, folder)
            appends = table.appends + 1
            num_to_compact = 1
            quotient = appends
            while quotient % FOLDERS_PER_JOIN == 0:
                quotient = quotient // FOLDERS_PER_JOIN
                num_to_compact = num_to_compact + FOLDERS_PER_JOIN - 1
            if num_to_compact > 1:
                rows_to_compact = Written(table.schema, folders[-num_to_compact:]).read(
                    self.spark
                )
                folders = (
                    folders[:-num_to_compact]
                    + self._save(name, rows_to_compact).folders
                )
            table = replace(table, folders=folders, appends=appends)
        return table

    def _latest_version(self) -> int:
        names = Location(self.spark, f"{self.root}/versions").child_names()
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        return max(versions, default=0)

    def _version_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/versions/{version:010d}.json")
