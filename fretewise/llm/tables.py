"""Reading the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fretewise.session import fresh_folder


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir``, stored as ``<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, longer by underscores if ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: While a table is staged, shuffles free their disk space at once, and Python workers get texts in smaller batches.
WHILE_STAGED = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps start from the files, so a lost executor costs no earlier step.
    """
    spark = df.sparkSession
    before = {setting: spark.conf.get(setting) for setting in WHILE_STAGED}
    try:
        for setting, value in WHILE_STAGED.items():
            spark.conf.set(setting, value)
        df.write.parquet(folder := fresh_folder(spark, name))
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)
    return spark.read.parquet(folder)
