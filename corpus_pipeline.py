"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again as the next one's ``docs``. All but the last
keep the columns of ``docs``:

1. drop documents that the quality classifier rejects;
2. keep one document of each group of near-duplicates;
3. cut passages of over 50 words that occur more than once;
4. mix the sources to their target weights, so documents may repeat;
5. turn the texts into tokens and check that they decode.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframes.llm import bpe, mixing, near_duplicates, quality, repeated_text
from blockframes.session import settle

#: Words of the shortest repeated passage that is cut.
PASSAGE_WORDS = 51


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score at least ``quality.KEEP``, learned from the folder's ``labels``."""
    model = quality.learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.score(F.col("text"), model) >= quality.KEEP)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs, words=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return repeated_text.cut_repeats(docs, PASSAGE_WORDS, words=True)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, tokens, n_tokens, decoded`` for each document of the mix."""
    v = bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    return bpe.with_tokens(docs, v, decoded=True).select("doc_id", "tokens", F.size("tokens").alias("n_tokens"), "decoded")


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
