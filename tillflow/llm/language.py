"""Language identification by a small convolutional network on bytes.

A text is lower-cased and reduced to letters and single spaces, then cut into
windows of a fixed number of bytes. Filters of several widths slide over a
window, each keeps its strongest response, and a softmax layer turns these into
a probability for each language. A text gets the mean of its windows, weighted
by their letters. The network is trained with numpy on a bounded sample of
labelled documents; every window of every text is then classified by Spark.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillflow.llm.words import slices
from tillflow.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Labelled documents taken for each language.
PER_LANGUAGE = 600
EPOCHS, BATCH, RATE = 8, 128, 0.01
#: Windows classified at once.
CHUNK = 16
UNKNOWN = "und"

_DROPPED = bytes(c for c in range(128) if not chr(c).isalpha() and not chr(c).isspace())
_SPACES = bytes.maketrans(b"\t\n\v\f\r\x1c\x1d\x1e\x1f", b" " * 9)
_ASCII_LETTER = re.compile("[A-Za-z]")


def has_letter(text: str | None) -> bool:
    return bool(text) and (bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text)))


def letters(text: str) -> bytes:
    """The text's lower-case letters in UTF-8, words parted by spaces."""
    return b" ".join(text.lower().encode("utf-8", "ignore").translate(_SPACES, _DROPPED).split())


def windows(data: bytes, size: int = WINDOW) -> np.ndarray:
    """All of the bytes in rows of ``size``; the last row is filled up with spaces."""
    return np.frombuffer(data.ljust(max(1, -(-len(data) // size)) * size), np.uint8).reshape(-1, size)


class ByteNetwork:
    def __init__(self, languages: list[str], seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages = languages
        # A filter of width w adds up one number for each of w neighbouring bytes.
        self.filters = {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.out = rng.normal(0, 0.1, (len(self.bias), len(languages))).astype(np.float32)
        self.shift = np.zeros(len(languages), np.float32)

    def _pooled(self, rows: np.ndarray, places: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        best, where = [], []
        for width, tables in self.filters.items():
            n = rows.shape[1] - width + 1
            response = np.take(tables[0], rows[:, :n], axis=0)
            for k in range(1, width):
                response += np.take(tables[k], rows[:, k:k + n], axis=0)
            if places:
                where.append(response.argmax(axis=1))
            best.append(response.max(axis=1))
        return np.concatenate(best, axis=1) + self.bias, where

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.out + self.shift
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return np.concatenate([self._softmax(self._pooled(rows[a:a + CHUNK])[0]) for a in range(0, len(rows), CHUNK)])

    def train(self, rows: np.ndarray, labels: np.ndarray, seed: int = 2) -> None:
        """Adam on the cross entropy. Only the strongest place of each filter gets a gradient."""
        rng = np.random.default_rng(seed)
        weights = [*self.filters.values(), self.bias, self.out, self.shift]
        mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(rows))
            for at in range(0, len(rows), BATCH):
                x, y = rows[order[at:at + BATCH]], labels[order[at:at + BATCH]]
                pooled, where = self._pooled(x, places=True)
                error = self._softmax(pooled)
                error[np.arange(len(y)), y] -= 1
                error /= len(y)
                back = (error @ self.out.T) * (pooled > 0)
                grads = []
                for k, (width, tables) in enumerate(self.filters.items()):
                    grad, part = np.zeros_like(tables), back[:, k * FILTERS:(k + 1) * FILTERS]
                    for j in range(width):
                        byte = x[np.arange(len(x))[:, None], where[k] + j]
                        np.add.at(grad[j], (byte, np.arange(FILTERS)[None, :]), part)
                    grads.append(grad)
                grads += [back.sum(axis=0), np.maximum(pooled, 0).T @ error, error.sum(axis=0)]
                step += 1
                for w, g, m, s in zip(weights, grads, mean, square):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-7)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Each text's language and its probability; ``und`` and 0 without letters."""
        known = [has_letter(t) for t in texts]
        parts = [windows(letters(t)) for t, k in zip(texts, known) if k]
        languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if parts and self.languages:
            rows = np.concatenate(parts)
            weight = np.maximum((rows != 32).sum(axis=1), 1)
            starts = np.append(0, np.cumsum([len(p) for p in parts])[:-1])
            totals = np.add.reduceat(self.probabilities(rows) * weight[:, None], starts)
            totals /= totals.sum(axis=1, keepdims=True)
            for i, row in zip((i for i, k in enumerate(known) if k), totals):
                languages[i], scores[i] = self.languages[int(row.argmax())], min(1.0, float(row.max()))
        return languages, scores


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of the documents, by a checksum of their id, never teaches the network."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def _samples(batches):
    """A few windows of each labelled text, one of them short."""
    for batch in batches:
        rows = []
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            if has_letter(text):
                data = letters(text)
                every = windows(data)
                rows += [(lang, every[k].tobytes()) for k in sorted({0, len(every) // 2, len(every) - 1})]
                rows.append((lang, data[:24].ljust(WINDOW)))
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())],
                                         names=["lang", "window"])


def train(docs: DataFrame) -> ByteNetwork:
    """Train on at most ``PER_LANGUAGE`` documents of each language that are
    labelled and not held out. Without any, the network knows no language."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where(F.col("lang").isNotNull() & ~held_out()).select("doc_id", "lang")
              .withColumn("k", F.row_number().over(order)).where(F.col("k") <= PER_LANGUAGE).select("doc_id").distinct())
    taught = docs.where(F.col("lang").isNotNull() & ~held_out()).select("doc_id", "lang", "text")
    rows = (taught.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")
            .mapInArrow(_samples, "lang string, window binary").toPandas().sort_values(["lang", "window"]))
    network = ByteNetwork(sorted(set(rows["lang"])))
    if len(rows):
        labels = np.searchsorted(np.array(network.languages), rows["lang"].to_numpy(str))
        network.train(np.frombuffer(b"".join(rows["window"]), np.uint8).reshape(-1, WINDOW), labels)
    return network


def _predict(shared):
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                languages, scores = shared.value.predict(part.column("text").to_pylist())
                rest = [part.column(n) for n in part.schema.names]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                                 names=[*part.schema.names, "lang_pred", "score"])
    return run


def predict(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``; columns of these
    names are replaced. Only ``text`` is looked at. A text that is null or has
    no letter, and any text when no language was learned, gets ``und`` and 0.
    Repeated rows get equal answers."""
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(network)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(_predict(shared), f"{fields}, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of every text in the ``documents`` table."""
    docs = read_table(spark, base_dir, "documents")
    return (predict(docs.select("doc_id", "text"), train(docs))
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))
