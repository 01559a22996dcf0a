"""Reading tables and keeping intermediate results where every executor finds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadscope.session import fresh_output_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` computed once, written to a new folder under ``spark.checkpoint.dir`` and read back.

    Later steps start from the files, so neither a lost executor nor a second
    use of the result repeats the work before them.
    """
    folder = fresh_output_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def one_row_each(docs: DataFrame, kept: DataFrame, same: Column, length: Column) -> DataFrame:
    """The row of ``docs`` that each row of ``kept`` stands for, told by the condition ``same``.

    ``kept`` says in ``copies`` how many rows it stands for.  Of several the
    one of the greatest ``length`` is returned; they are aggregated, never
    gathered, and cost a second pass only where there are any.
    """
    single = docs.join(kept.where("copies = 1"), same, "left_semi")
    several = kept.where("copies > 1")
    if several.isEmpty():
        return single
    best = F.max_by(F.struct(*docs.columns), F.struct(length, F.xxhash64(*docs.columns))).alias("row")
    return single.union(docs.join(several, same).groupBy(*kept.columns).agg(best).select("row.*"))
