"""Toxicity classifier on subwords: an averaged bag of embeddings under a softmax.

A text is the bag of the character n-grams of its words, ends marked.  Each n-gram
has an embedding; their average goes through a linear softmax, and both layers are
trained together.  A misspelt or inflected word shares most n-grams with the word
it comes from, so it is recognised without having been seen.

With two classes the softmax depends on one number per n-gram, its embedding times
the difference of the class vectors.  Training uses that in both directions, and
scoring a text is a sum of table look-ups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm import text_arrays as ta
from reelkit.llm.storage import documents

SIZES = (3, 4, 5)
BUCKET_BITS, DIMENSIONS = 18, 8
#: Labelled documents of each class used for training, at most.
SAMPLE_PER_CLASS = 1500
#: Weight of all toxic texts in training; under a half, so that clean texts are left alone.
TOXIC_WEIGHT = 0.15
#: N-grams in fewer training texts say nothing reliable and count as 0.
LEAST_TEXTS = 10
#: Averages of many n-grams are small; this factor brings them to the scale of the weights.
SCALE = 300.0

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_INSIDE = np.zeros(256, bool)
_INSIDE[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of each n-gram, text it is in), for letters, digits and non-ASCII bytes, lower-cased."""
    # Each text gets a blank before it, so that words at its ends are marked too.
    spaced = np.insert(data, offsets[:-1], 32) if len(offsets) > 1 else data
    spaced = np.append(spaced, np.uint8(32))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets) + 1)
    low = _LOWER[spaced]
    inside = _INSIDE[low]
    names = ta._BYTE_VALUES[np.where(inside, low, 32)]
    gram, found, where = names, [], []
    for size in range(2, max(SIZES) + 1):
        gram = gram[:-1] * np.uint64(0x9E3779B97F4A7C15) + names[size - 1 :]
        if size in SIZES and len(gram):
            good = np.ones(len(gram), bool)
            for k in range(1, size - 1):
                good &= inside[k : k + len(gram)]
            at = np.flatnonzero(good)
            found.append((ta.mix(gram[at]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
            where.append(text[at])
    return (np.concatenate(found), np.concatenate(where)) if found else (np.zeros(0, np.int32), np.zeros(0, np.int64))


def train(texts: list[str], toxic: list[int], steps: int = 150, rate: float = 0.05, seed: int = 0) -> tuple[np.ndarray, float]:
    """(number of each n-gram, bias) such that a text's logit is ``SCALE`` times the mean number plus the bias.

    Embeddings and class vectors are fitted together by Adam on all texts at once.
    The classes have fixed weights, whatever their numbers.
    """
    data, offsets = ta.utf8(pa.array(texts, pa.string()))
    columns: tuple[list, list, list] = ([], [], [])
    for i, j in ta.chunks(offsets):
        bucket, text = subwords(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        ordered = np.sort((text + i) << BUCKET_BITS | bucket)
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)
        count = np.diff(np.append(first, len(ordered)))
        owner = ordered[first] >> BUCKET_BITS
        share = SCALE * count / np.maximum(np.bincount(owner, count, len(texts)), 1)[owner]
        for column, part, kind in zip(columns, (owner, ordered[first] & (1 << BUCKET_BITS) - 1, share), (np.int32, np.int32, np.float32)):
            column.append(part.astype(kind))
    text, bucket, share = map(np.concatenate, columns)
    known = np.bincount(bucket, minlength=1 << BUCKET_BITS) >= LEAST_TEXTS
    text, bucket, share = (column[known[bucket]] for column in (text, bucket, share))
    bucket, size = (np.cumsum(known) - 1)[bucket], int(known.sum())
    label = np.array(toxic, np.float64)
    weight = np.where(label == 1, TOXIC_WEIGHT / max(label.sum(), 1), (1 - TOXIC_WEIGHT) / max((1 - label).sum(), 1))

    random = np.random.default_rng(seed)
    parameters = [random.normal(0, 0.01, (size, DIMENSIONS)), random.normal(0, 0.5, DIMENSIONS), np.zeros(1)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    for step in range(1, steps + 1):
        embeddings, classes, bias = parameters
        logits = np.bincount(text, share * (embeddings @ classes)[bucket], len(texts)) + bias[0]
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - label) * weight
        per_bucket = np.bincount(bucket, share * error[text], size)
        gradients = [np.outer(per_bucket, classes), embeddings.T @ per_bucket, np.array([error.sum()])]
        for p, g, (mean, square) in zip(parameters, gradients, moments):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-10)
    numbers = np.zeros(1 << BUCKET_BITS, np.float32)
    numbers[known] = parameters[0] @ parameters[1]
    return numbers, float(parameters[2][0])


def _score(numbers: np.ndarray, bias: float):
    def run(batches):
        for batch in batches:
            data, offsets = ta.utf8(batch.column(1))
            scores = np.zeros(batch.num_rows)
            for i, j in ta.chunks(offsets):
                bucket, text = subwords(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                total, size = np.bincount(text, numbers[bucket], j - i), np.bincount(text, minlength=j - i)
                scores[i:j] = SCALE * total / np.maximum(size, 1) + bias
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(scores, -30, 30))))], ["id", "score"])

    return run


def held_out(id_col: str) -> Column:
    """A fifth of all ids, chosen by checksum, that training never sees."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    sample_per_class: int = SAMPLE_PER_CLASS,
) -> DataFrame:
    """One row per document row: ``(id, held_out, score, predicted)``.

    The model is trained on the driver, on up to ``sample_per_class`` labelled
    documents of each class that are not held out, chosen by a hash of their ids;
    every text is then scored whole.  ``score`` is the probability of label 1 and
    ``predicted`` is 1 from 0.5 on.  Texts that are null or have no subwords get the score
    of the bias alone.  Labels that are null or belong to no document are ignored.
    Without labels of both classes every score is that of an untrained model.
    """
    known = labels.filter(F.col(label_col).isin(0, 1) & ~held_out(id_col)).select(F.col(id_col), F.col(label_col).cast("int").alias("_label"))
    chosen = [known.filter(F.col("_label") == c).orderBy(F.xxhash64(id_col), id_col).limit(sample_per_class) for c in (0, 1)]
    sample = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("_text")).join(F.broadcast(chosen[0].union(chosen[1])), id_col)
    rows = sorted(sample.select(id_col, "_text", "_label").collect())
    numbers, bias = train([r[1] for r in rows], [r[2] for r in rows])
    scored = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col)).mapInArrow(_score(numbers, bias), "id long, score double")
    return scored.select(F.col("id").alias(id_col), held_out("id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels table."""
    return score_toxicity(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
