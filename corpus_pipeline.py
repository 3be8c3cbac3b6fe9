"""From raw documents to token files: the corpus operators, one after the other.

``run(spark, folder)`` applies ``STAGES`` to the table ``documents`` of a folder.
Each stage's result is written to the shared checkpoint folder and read back,
so a lost executor costs no more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm.common import run_folder, staged
from tablefeed.llm.decontamination import remove_benchmark
from tablefeed.llm.mixing import mix, steady_chance, text_size
from tablefeed.llm.near_duplicates import drop_near_duplicates
from tablefeed.llm.quality import keep_good_documents
from tablefeed.llm.token_files import read_token_files, write_token_files
from tablefeed.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on ``labels``, rejects."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of ``benchmark`` items; drop documents that consist mostly of them."""
    return remove_benchmark(docs, read_table(spark, folder, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its target size."""
    mixed = mix(docs, text_size(), steady_chance("doc_id", "text"))
    copies = F.col(mixed.columns[-1])
    repeated = mixed.withColumn(mixed.columns[-1], F.explode(F.array_repeat(F.lit(1), copies)))
    return repeated.select(*docs.columns)


def token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents to token files and list what the files hold."""
    return read_token_files(write_token_files(docs, run_folder(spark, "corpus-tokens")))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("mixing", mixed_documents),
    ("token_files", token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the ``documents`` in ``folder``; returns the last one's result."""
    home = run_folder(spark, "pipeline")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), home, name)
    return docs
