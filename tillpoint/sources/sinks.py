"""Writing table snapshots and documents.

A write job never overwrites the tables it reads. Each run writes the next snapshot of
every changed table into an output folder, one Parquet folder per table, and writes a
`_COMMITTED` marker folder last; readers treat a snapshot without the marker as
incomplete. Spark's file committer makes each table folder all-or-nothing, and a
re-run of a failed job simply rewrites the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.schemas import PAYMENTS, STORE_TABLES
from tillpoint.session import join_path, new_output
from tillpoint.sources.tables import fill_defaults, read_table, table_path

COMMIT_MARKER = "_COMMITTED"


def write_tables(frames: dict[str, DataFrame], output: str, mode: str = "overwrite") -> None:
    """Writes each frame to `<output>/<name>.parquet`, then the commit marker."""
    spark = None
    for name, df in frames.items():
        df.write.mode(mode).parquet(table_path(output, name))
        spark = df.sparkSession
    if spark is not None:
        spark.createDataFrame([(sorted(frames),)], "tables array<string>").write.mode("overwrite").json(
            join_path(output, COMMIT_MARKER))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of `df`, written once to shared storage and read from there.

    Like a checkpoint this cuts the lineage and outlives a lost executor, but a checkpoint
    computes its last stage twice.
    """
    path = new_output(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_receipts_json(receipt_docs: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON document per line, one line per receipt."""
    receipt_docs.write.mode(mode).json(path)


def is_empty_table(spark: SparkSession, location: str, name: str) -> bool:
    """True when the table is absent or has no rows."""
    try:
        return read_table(spark, location, name).limit(1).count() == 0
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return True
        raise


def bulk_seed_load(spark: SparkSession, frames: dict[str, DataFrame], target: str, reset: bool = False) -> bool:
    """Writes a complete store data set to `target` only when its users table is empty.

    With `reset`, the target tables are replaced whatever they hold. Returns whether the
    data set was written. Every store table is written with its declared columns; a
    table the data set lacks (such as login sessions) is written empty, so no rows of an
    earlier data set survive.
    """
    if not reset and not is_empty_table(spark, target, "users"):
        return False
    typed = {}
    for name, schema in STORE_TABLES.items():
        df = fill_defaults(frames[name], name) if name in frames else spark.createDataFrame([], schema)
        typed[name] = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    typed["users"] = typed.pop("users")  # last: an interrupted load leaves it empty and can be repeated
    write_tables(typed, target, mode="overwrite")
    return True


def payments_unified(payments: DataFrame, legacy: DataFrame | None = None) -> DataFrame:
    """Payments written before and after the provider columns existed, in one schema.

    Rows lacking provider values keep them null; nothing else changes. Each payment id
    appears once.
    """
    out = payments
    if legacy is not None:
        out = out.unionByName(legacy, allowMissingColumns=True)
    out = out.select(*[F.col(f.name).cast(f.dataType) for f in PAYMENTS.fields])
    return out.dropDuplicates(["id"])
