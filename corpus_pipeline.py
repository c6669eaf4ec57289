"""Prepares the documents of a data folder for training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns what it keeps; its rows are written to
the shared folder and read again as the next stage's documents. All stages but the last
return the columns they were given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm import line_dedup, mixing, packing, quality_model, set_join
from loadlens.llm.shared import stage
from loadlens.llm.tokens import tokenizer_path
from loadlens.sources.tables import read_table

# Near copies share this percentage of their shingles of five words.
SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80


def beside_other_columns(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What `work` keeps of `docs`, with the same columns. Those it has no use for carry other names
    meanwhile, so that none clashes with a column that it adds."""
    names = {c: c if c in ("doc_id", "text", "source") else f"column_{k}" for k, c in enumerate(docs.columns)}
    done = work(docs.toDF(*names.values()))
    return done.select(*[F.col(name).alias(c) for c, name in names.items()])


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects. Null and empty texts are judged too."""
    weights = quality_model.train(docs, read_table(spark, data_dir, "labels"))
    return beside_other_columns(docs, lambda d: quality_model.score_quality(d, weights).where("predicted = 1"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes lines that many documents repeat out of all but one of them. No document goes; a column
    `n_chars` follows the text."""
    kept = beside_other_columns(docs, line_dedup.drop_repeated_lines)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of every group of near copies. Texts without words
    and rows without doc_id have no copies."""
    return set_join.keep_one_of_each_group(docs, SHINGLE_WORDS, SIMILAR_PERCENT)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes every source to its target size, in training order; a document that is trained
    on more than once has as many rows. Texts without words are not trained on."""
    return beside_other_columns(docs, lambda d: mixing.in_training_order(mixing.mix_documents(d)))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the token ids of all documents into training sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line deduplication", drop_common_lines),
    ("near copies", keep_one_near_copy),
    ("source mixture", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed training sequences of the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
