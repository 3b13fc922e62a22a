"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents it keeps; the
last one returns the pieces of all training sequences. Stages are written as
Parquet and read again by the next, so a lost executor never costs more than
the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.common import read_table, stored
from ledgerscope.llm.language import held_out, identify
from ledgerscope.llm.mixing import mixed
from ledgerscope.llm.packing import pack, pieces
from ledgerscope.llm.repeats import remove_repeats
from ledgerscope.llm.simhash import one_per_group


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language is not recognised with confidence."""
    return identify(docs, docs.where(~held_out())).where("not rejected").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts."""
    return remove_repeats(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(pieces(docs.select("doc_id", "source", "text"), tokenizer))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
