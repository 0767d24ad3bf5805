"""Shared steps of the text operators: whole texts, stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.sources.lake import load
from candlewick.sources.workdir import fresh_dir

#: One word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table under ``root``."""
    return load(spark, root, "documents")


def whole_text(name: str = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read again after
    a loss, instead of repeating the work above them.
    """
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
