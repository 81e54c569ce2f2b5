"""Reading monthly flight archives: ZIP files that each hold one CSV with a header.

Archives are listed and loaded by Spark's ``binaryFile`` source, so they are
spread over tasks (one archive per row). Each task opens its archives with
the standard ``zipfile`` and ``csv`` modules and yields Arrow-friendly pandas
batches of text columns. The function is self-contained so that executors
need nothing beyond the Python standard library and pandas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_ROWS = 10_000


def _archive_rows(columns: Sequence[str], batch_rows: int):
    def read(batches):
        import csv
        import io
        import zipfile

        import pandas as pd

        def flush(buf):
            return pd.DataFrame(buf, columns=list(columns), dtype=object)

        for pdf in batches:
            for content in pdf["content"]:
                with zipfile.ZipFile(io.BytesIO(bytes(content))) as zf:
                    members = [n for n in zf.namelist() if n.lower().endswith(".csv")]
                    if not members:
                        raise ValueError(f"an archive has no .csv member, only {zf.namelist()[:5]}")
                    with zf.open(members[0]) as raw:
                        reader = csv.reader(io.TextIOWrapper(raw, encoding="utf-8", newline=""))
                        header = next(reader, None)
                        if header is None:
                            continue
                        pos = {name: i for i, name in enumerate(header)}
                        take = [pos.get(c) for c in columns]
                        buf = []
                        for rec in reader:
                            buf.append([
                                (rec[i] if i is not None and i < len(rec) and rec[i] != "" else None) for i in take
                            ])
                            if len(buf) >= batch_rows:
                                yield flush(buf)
                                buf = []
                        if buf:
                            yield flush(buf)

    return read


def zip_csv_scan(spark: SparkSession, path: str, columns: Sequence[str], glob: str = "*.zip",
                 batch_rows: int = BATCH_ROWS) -> DataFrame:
    """All-text rows of the first ``.csv`` member of every archive under ``path``.

    Columns are taken by header name; absent ones are null and extra ones are
    ignored. Empty fields are null and repeated rows are kept. No archive at
    all is an error, and so is one without a ``.csv`` member.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(path)
    if files.select("path").limit(1).count() == 0:
        raise FileNotFoundError(f"no archives matching {glob!r} under {path}")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return files.select("content").mapInPandas(_archive_rows(list(columns), batch_rows), schema)
