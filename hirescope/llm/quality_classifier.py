"""A quality score for documents, learnt from labelled ones.

Word vectors come from random indexing: every word has a fixed random vector, and its
word vector is the sum of the random vectors of the words that stand next to it, over
the whole corpus. A document's features are the mean and the spread of its words'
vectors and how much its words recur. A network of two layers turns them into a probability, and a temperature
fitted on labelled rows that it hasn't learnt from makes that probability honest.

Words are runs of letters and digits or runs of marks, with case. The table of vectors has
a fixed size, so a word's vector is the sum of two rows, chosen by its hash: of 33 million
pairs of rows hardly two words of a corpus share both. Only labelled rows are sampled, ``MAX_LABELLED`` at most; word vectors use
all documents, and every document gets a score.

Defined results: null and empty texts have zero features and get the score that follows
from those; repeated rows get equal scores; a table without any labels scores 0.5; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.llm.partial_sums import summed_table
from hirescope.llm.rolling_hash import word_hashes
from hirescope.llm.rows import quoted
from hirescope.session import cut_lineage

WORDS, SIZE = 8192, 48
FEATURES = 2 * SIZE + 4
NEIGHBOURS = 2
MAX_LABELLED = 40_000
HIDDEN, EPOCHS, BATCH, RATE = 32, 30, 256, 0.003


def random_vectors() -> np.ndarray:
    """The fixed random vector of each row: a few ones and minus ones."""
    values = np.random.default_rng(8).integers(0, 6, (WORDS, SIZE))
    return np.where(values == 0, -1.0, np.where(values == 1, 1.0, 0.0))


def word_numbers(text: bytes) -> np.ndarray:
    """A number for each word of a text, in order, that holds its two rows of the table."""
    return (word_hashes(text, marks=True) >> np.uint64(38)).astype(np.int64)


def rows_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return words // WORDS, words % WORDS


def vectors_of(table: np.ndarray, words: np.ndarray) -> np.ndarray:
    first, second = rows_of(words)
    return table[first] + table[second]


def add_neighbours(table: np.ndarray, batch: pa.RecordBatch) -> None:
    """Adds, for each word, the random vectors of its neighbours."""
    vectors = random_vectors()
    for text in batch.column(0):
        words = word_numbers(text.as_py())
        for at in range(0, len(words), 50_000):
            part = words[at : at + 50_000]
            own = vectors_of(vectors, part)
            around = np.zeros((len(part), SIZE))
            for shift in range(1, NEIGHBOURS + 1):
                around[shift:] += own[:-shift]
                around[:-shift] += own[shift:]
            for rows in rows_of(part):
                order = np.argsort(rows, kind="stable")
                first = np.flatnonzero(np.diff(rows[order], prepend=-1))
                table[rows[order][first]] += np.add.reduceat(around[order], first)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Rows of length one, without the direction that all of them share."""
    table = summed_table(texts, (WORDS, SIZE), add_neighbours)
    table = table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
    # A little of its own random vector tells words with like neighbours apart.
    table = table - table.mean(0) + random_vectors() / np.sqrt(SIZE)
    return table.astype(np.float32)


def features_of(vectors: np.ndarray) -> Column:
    """The features of the column ``text``, as 32-bit numbers."""

    @F.arrow_udf(T.BinaryType())
    def features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([pooled(vectors, word_numbers(t.as_py())).tobytes() for t in batch], pa.binary())

    return features("text")


def pooled(vectors: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Mean and spread of the vectors; how much words recur, and how many there are."""
    if not len(words):
        return np.zeros(FEATURES, np.float32)
    numbers, counts = np.unique(words, return_counts=True)
    share = (counts / len(words)).astype(np.float32)
    found = vectors_of(vectors, numbers)
    mean = share @ found
    same_next = np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0
    recurring = [same_next, share @ share, len(numbers) / len(words), np.log1p(len(words)) / 10]
    spread = np.sqrt(np.maximum(share @ found**2 - mean**2, 0))
    return np.concatenate([mean, spread, recurring]).astype(np.float32)


class Network:
    """Two layers and a temperature, fitted by Adam in small batches."""

    def __init__(self, x: np.ndarray, y: np.ndarray, calibration: np.ndarray):
        random = np.random.default_rng(1)
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-4
        self.temperature = 1.0
        sizes = (x.shape[1], HIDDEN)
        self.weights = [
            random.normal(0, sizes[0] ** -0.5, sizes), np.zeros(HIDDEN),
            random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1),
        ]
        learnt = np.flatnonzero(~calibration)
        self._fit(x[learnt], y[learnt], random)
        if calibration.any() and len(set(y[calibration])) == 2:
            logits = self.logits(x[calibration])
            losses = {t: log_loss(logits / t, y[calibration]) for t in np.geomspace(0.25, 8, 60)}
            self.temperature = min(losses, key=losses.get)

    def _fit(self, x: np.ndarray, y: np.ndarray, random: np.random.Generator) -> None:
        x = (x - self.mean) / self.scale
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        # Both labels weigh the same in a batch, as one is often rare.
        weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-3), 0.5 / max(1 - y.mean(), 1e-3))
        step = 0
        for _ in range(EPOCHS):
            for rows in np.array_split(random.permutation(len(x)), max(1, len(x) // BATCH)):
                a, b, c, d = self.weights
                hidden = np.tanh(x[rows] @ a + b)
                error = (sigmoid(hidden @ c + d) - y[rows]) * weight[rows] / max(len(rows), 1)
                back = error[:, None] * c * (1 - hidden**2)
                slopes = [x[rows].T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True)]
                step += 1
                for k, slope in enumerate(slopes):
                    slope = slope + 1e-4 * self.weights[k]
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.999 * second[k] + 0.001 * slope**2
                    change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] = self.weights[k] - RATE * change

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((x - self.mean) / self.scale @ a + b) @ c + d

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(x) / self.temperature)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def log_loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, np.where(y == 1, -logits, logits))))


def matrix(features: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(features.to_pylist()), np.float32).reshape(-1, FEATURES).astype(float)


def fit(labelled: DataFrame) -> Network | None:
    """Learns from ``features`` and ``label``, with a fifth of the rows for the temperature.

    Beyond ``MAX_LABELLED`` rows a share of them is taken, by a hash of ``doc_id`` and the
    features, so that copies of a text are dealt out one by one.
    """
    deal = F.pmod(F.xxhash64("doc_id", "features", F.lit(1)), F.lit(1_000_000))
    share = min(1.0, MAX_LABELLED / max(labelled.count(), 1))
    rows = labelled.where(deal < int(share * 1_000_000)).select("features", "label").toArrow()
    if not len(rows):
        return None
    rows = rows.sort_by([("features", "ascending"), ("label", "ascending")]).combine_chunks()
    x, y = matrix(rows["features"]), rows["label"].to_numpy().astype(float)
    return Network(x, y, np.arange(len(x)) % 5 == 4)


def score_of(network: Network | None) -> Column:
    @F.arrow_udf(T.DoubleType())
    def score(features: pa.Array) -> pa.Array:
        x = matrix(features)
        return pa.array(np.full(len(x), 0.5) if network is None else network.probability(x))

    return score("features")


def score_documents(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``score`` for each row of ``docs``; ``labels`` has ``doc_id`` and ``label`` (0 or 1)."""
    texts = docs.select(
        quoted(doc_id).alias("doc_id"), F.coalesce(quoted(text).cast("binary"), F.lit(b"")).alias("text")
    )
    vectors = word_vectors(texts.select("text"))
    features = cut_lineage(texts.select("doc_id", features_of(vectors).alias("features")))
    known = labels.where("label IS NOT NULL").select("doc_id", F.col("label").cast("int").alias("label"))
    network = fit(features.join(known, "doc_id"))
    return features.select("doc_id", score_of(network).alias("score"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document; rows with a remainder of 1 are kept out of learning."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(remainder != 1)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score_documents(docs, labels.select("doc_id", F.col("quality").alias("label")))
    held_out = F.coalesce(remainder == 1, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
