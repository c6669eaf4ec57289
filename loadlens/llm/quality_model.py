"""A quality classifier: logistic regression over hashed word n-grams.

Every word is seen in two ways: by its spelling, and by its form (which kinds of characters it
has, and whether it repeats a word just before it). Both give n-grams that are hashed into a
fixed number of weights. The weights are learned with follow-the-regularised-leader updates
from a bounded sample of labelled documents; a score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.words import blocks, hash_spans, mix, text_bytes, word_spans
from loadlens.sources.tables import read_table

HELD_OUT_FOLDS = 4
HELD_OUT_FOLD = 2
# The model learns from at most this many labelled documents, taken in a fixed random order.
MAX_TRAINING_DOCUMENTS = 12_000
WEIGHTS = 1 << 18
EPOCHS = 3
ACCEPT = 0.7
# Bits of a word's form.
_FORMS = {range(97, 123): 1, range(65, 91): 2, range(48, 58): 4, b".,;:?'\"-()": 8, b"!": 16, range(128, 256): 32}
_OTHER, _REPEATED = 64, 128


def held_out(doc_id: Column) -> Column:
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(HELD_OUT_FOLDS)) == HELD_OUT_FOLD


def _form_bits() -> np.ndarray:
    bits = np.full(256, _OTHER, np.uint8)
    for chars, bit in _FORMS.items():
        bits[list(chars)] = bit
    return bits


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight indices and values of all texts, and the offsets of texts.

    Each n-gram counts for its share of the text's words; one more feature tells how long
    the text is, so that even an empty text has one.
    """
    data, offsets = text_bytes(texts)
    starts, ends, bounds = word_spans(data, offsets)
    spelling = hash_spans(data, starts, ends, lower=True)
    edges = np.stack([starts, ends], axis=1).reshape(-1)
    forms = np.bitwise_or.reduceat(np.append(_form_bits()[data], 0), edges)[::2] if len(starts) else np.empty(0, np.uint8)
    counts = np.diff(bounds)
    place = np.arange(len(starts)) - np.repeat(bounds[:-1], counts)
    for back in (1, 2):
        same = np.zeros(len(starts), bool)
        same[back:] = (spelling[back:] == spelling[:-back]) & (place[back:] >= back)
        forms = forms | np.where(same, _REPEATED, 0).astype(np.uint8)

    def ngram(codes: np.ndarray, n: int, kind: int) -> np.ndarray:
        out = np.full(len(codes), kind, np.uint64)
        for back in range(n):
            earlier = np.zeros(len(codes), np.uint64)
            earlier[back:] = codes[: len(codes) - back]
            out = mix(out + np.where(place >= back, earlier, np.uint64(0)))
        return (out % np.uint64(WEIGHTS)).astype(np.int64)

    codes = forms.astype(np.uint64) + np.uint64(1)
    grams = np.stack([ngram(codes, 1, 1), ngram(codes, 2, 2), ngram(codes, 3, 3), ngram(spelling, 1, 4), ngram(spelling, 2, 5)], axis=1)
    length = np.ceil(np.log2(counts + 1)).astype(np.uint64)
    per_text = (mix(length + np.uint64(1 << 32)) % np.uint64(WEIGHTS)).astype(np.int64)
    index = np.insert(grams.reshape(-1), bounds[:-1] * grams.shape[1], per_text)
    value = np.insert(np.repeat(1 / np.maximum(counts, 1), counts * grams.shape[1]), bounds[:-1] * grams.shape[1], 1.0)
    return index, value, bounds * grams.shape[1] + np.arange(len(bounds))


def fit(rows: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = EPOCHS, rate: float = 0.5,
        beta: float = 1.0, l1: float = 0.02, l2: float = 1e-4) -> np.ndarray:
    """Weights after follow-the-regularised-leader updates over (label, indices, values)."""
    total, squares = np.zeros(WEIGHTS), np.zeros(WEIGHTS)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = total[at]
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(squares[at])) / rate + l2), 0.0)

    for _ in range(epochs):
        for label, at, x in rows:
            w = weights(at)
            step = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            grown = squares[at] + step * step
            total[at] += step - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w
            squares[at] = grown
    return weights(slice(None)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> np.ndarray:
    """Learns from `labels` (doc_id, quality 0 or 1) and the texts of `docs`.

    At most `max_documents` labelled documents are used. Rows without an id or a label, and
    held-out ids, are not; repeated rows count once each, and other columns don't matter.
    Without any labelled document all weights are 0.
    """
    order = F.xxhash64("doc_id", F.lit("sample"))
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    sample = known.select(F.col("doc_id").alias("_id"), "quality", order.alias("_order")).orderBy("_order", "_id").limit(max_documents)
    texts = (docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))
             .select(F.col("text").cast("string"), F.col("quality").cast("int"), "_order"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in blocks(batch.column("text")):
                index, value, bounds = features(block)
                rows = []
                for a, b in zip(bounds[:-1], bounds[1:]):
                    at, codes = np.unique(index[a:b], return_inverse=True)
                    rows.append((at.astype(np.int32).tobytes(), np.bincount(codes, value[a:b]).astype(np.float32).tobytes()))
                part = batch.slice(start, len(block))
                yield pa.RecordBatch.from_arrays([part.column("quality"), part.column("_order"), *map(pa.array, zip(*rows))],
                                                 names=["quality", "_order", "at", "x"])

    found = texts.mapInArrow(extract, "quality int, _order long, at binary, x binary").collect()
    rows = sorted(found, key=lambda r: (r["_order"], r["quality"], r["at"]))
    return fit([(r["quality"], np.frombuffer(r["at"], np.int32), np.frombuffer(r["x"], np.float32)) for r in rows])


def score_quality(docs: DataFrame, weights: np.ndarray, accept: float = ACCEPT) -> DataFrame:
    """All rows and columns of `docs` with `score` (0 to 1) and `predicted` (1 from `accept`
    on), which replace columns of these names. Null texts count as empty; these have a score
    as well. Only the text bears on it."""
    source = docs.drop("score", "predicted").withColumn("text", F.col("text").cast("string"))
    schema = source.selectExpr("*", "0D AS score", "0 AS predicted").schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in blocks(batch.column("text")):
                index, value, bounds = features(block)
                found = 1 / (1 + np.exp(-np.clip(np.add.reduceat(weights[index] * value, bounds[:-1]), -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(start, len(block)).columns, pa.array(found), pa.array((found >= accept).astype(np.int32))],
                    names=[*batch.schema.names, "score", "predicted"])

    return source.mapInArrow(score, schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document of a data folder, learned from its labels table."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weights = train(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, weights).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
