"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is written as Parquet
and read again as the next stage's ``docs``.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.decontamination import benchmark_hits
from civicflow.llm.language import language_of, train_languages
from civicflow.llm.lines import drop_shared_lines
from civicflow.llm.near_duplicates import drop_near_duplicates
from civicflow.llm.packing import pack_documents
from civicflow.session import scratch_path
from civicflow.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text is recognisably in one of the languages that they are labelled with."""
    model = train_languages(docs)
    return docs.where(language_of(docs["text"], model, spark)["accepted"])


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a line that ten or more documents share only at its first place.

    Documents that consist of nothing else go.
    """
    out = drop_shared_lines(docs, keep_first=True).where("n_dropped = 0 OR trim(kept) <> ''")
    changed = {"text": F.when(F.col("n_dropped") > 0, F.col("kept")).otherwise(F.col("row.text")),
               "n_chars": F.when(F.col("n_dropped") > 0, F.length("kept")).otherwise(F.col("row.n_chars"))
               .cast("long") if "n_chars" in docs.columns else None}
    return out.select(*[(changed[c] if changed.get(c) is not None else F.col("row")[c]).alias(c) for c in docs.columns])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles at least 80 % alike."""
    return drop_near_duplicates(docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a ten-word passage of a benchmark item."""
    return docs.where(benchmark_hits(docs["text"], read_table(spark, sf_dir, "benchmark"))["n_hit"] == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("shared lines", remove_shared_lines),
    ("near duplicates", remove_near_duplicates),
    ("benchmark texts", remove_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
