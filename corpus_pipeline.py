"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, tables_dir) and
returns the documents it keeps, with their columns; the last one returns the
packed pieces.  Between steps the documents are written as Parquet, so a lost
executor repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from straypoint.llm.bpe import tokenizer_file
from straypoint.llm.columns import documents
from straypoint.llm.packing import pack_documents
from straypoint.llm.quality import keep_good
from straypoint.llm.simhash import drop_near_duplicates
from straypoint.llm.substrings import remove_repeats
from straypoint.llm.toxicity import drop_toxic, fit_toxicity, training_labels
from straypoint.session import configure, materialize


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    configure(spark)
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, tables_dir)))


def of_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    configure(spark)
    return keep_good(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    configure(spark)
    return drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    configure(spark)
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    configure(spark)
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", of_good_quality),
    ("near-duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = documents(spark, tables_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), "documents")
    return STAGES[-1][1](spark, docs, tables_dir)
