"""Tables that are replaced without ever being unreadable.

Each version of a table is written to a folder of its own. It counts from the moment that its commit, a small file that lists the
folders it consists of, exists; readers take the newest commit. A run that fails before that leaves the old version as it was. Old versions stay until their owner removes them.

    <table>/_commits/00000002-4f0c...    the columns and the folders of version 2
    <table>/00000002-4f0c.../data        its rows
    <table>/00000002-4f0c.../<report>    what the run that wrote it reported
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contrail.sources.files import files_under, lines_of, open_path, write_note
from contrail.sources.sinks import write_partitioned


class VersionedTable:
    """The table in the folder ``path``, partitioned by ``by``."""

    def __init__(self, spark: SparkSession, path: str, by: Sequence[str] = ("Year", "Month")):
        self.spark, self.path, self.by = spark, path.rstrip("/"), tuple(by)

    def version(self) -> str | None:
        """The name of the newest committed version, if there is one."""
        fs, commits = open_path(self.spark, f"{self.path}/_commits")
        names = [s.getPath().getName() for s in fs.listStatus(commits)] if fs.exists(commits) else []
        return max((n for n in names if not n.startswith(".")), default=None)

    def _commit(self) -> list[str]:
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"{self.path} holds no committed version")
        return list(lines_of(self.spark, f"{self.path}/_commits/{version}"))

    def folders(self) -> list[str]:
        """The folders that the newest version consists of, relative to the table."""
        return self._commit()[1:]

    def partitions(self) -> dict[tuple[str, ...], list[str]]:
        """The folders of the newest version by the values of its partition columns, as text."""
        found: dict[tuple[str, ...], set[str]] = {}
        for folder in self.folders():
            for file in files_under(self.spark, f"{self.path}/{folder}", ".parquet"):
                inside = file.rsplit("/", 1)[0].split("/")[-len(self.by) :]
                part = f"{folder.partition('/data')[0]}/data/{'/'.join(inside)}"
                found.setdefault(tuple(p.partition("=")[2] for p in inside), set()).add(part)
        return {values: sorted(parts) for values, parts in found.items()}

    def read(self) -> DataFrame:
        """The rows of the newest version."""
        schema, *folders = self._commit()
        schema = T.StructType.fromJson(json.loads(schema))
        whole: dict[str, list[str]] = {}
        for folder in folders:
            version, _, part = folder.partition("/data")
            whole.setdefault(f"{self.path}/{version}/data", []).append(f"{self.path}/{version}/data{part}")
        out = None
        for base, parts in whole.items():
            rows = self.spark.read.schema(schema).option("basePath", base).parquet(*parts)
            out = rows if out is None else out.unionByName(rows)
        return out

    def report(self, name: str) -> DataFrame:
        """What the run that wrote the newest version reported under ``name``."""
        return self.spark.read.parquet(f"{self.path}/{self.version()}/{name}")

    def replace(
        self, rows: DataFrame, reports: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None, keep: Sequence[str] = (), deal: bool = True
    ) -> DataFrame:
        """Write ``rows`` as the new version and return it as read back.

        ``reports`` are computed from the stored rows and written beside them before the new version counts. ``keep`` names folders of the old
        version that the new one takes over untouched. ``deal`` is that of :func:`write_partitioned`.
        """
        last = self.version()
        version = f"{int(last.split('-')[0]) + 1 if last else 1:08d}-{uuid.uuid4().hex[:12]}"
        data = f"{self.path}/{version}/data"
        write_partitioned(rows, data, self.by, deal=deal)
        stored = self.spark.read.schema(rows.schema).parquet(data)
        for name, make in (reports or {}).items():
            make(stored).coalesce(1).write.parquet(f"{self.path}/{version}/{name}")
        new = [f"{version}/data"] if not keep or files_under(self.spark, data, ".parquet") else []
        write_note(self.spark, f"{self.path}/_commits/{version}", "\n".join([json.dumps(rows.schema.jsonValue()), *new, *keep]) + "\n")
        return self.read()
