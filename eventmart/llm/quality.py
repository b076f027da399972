"""Text quality from raw bytes, by a small convolutional network in numpy.

The network reads a document as bytes. Learned filters slide over overlapping
chunks that cover the whole text; each chunk is summed up by how strongly every
filter responds in it, the strongest and the mean chunk are kept for each
filter, and one output unit turns them into a probability. Nothing but the text
is an input.

The filters learn from a few chunks of each text in a bounded sample of labelled
rows. The output unit is then fitted to what the finished filters find in the
whole texts of that sample, so that it knows how strong the strongest of many
chunks tends to be. Both are cut or computed where the texts are; texts never
leave the executors.

Filters of width ``WIDTH`` over one-hot bytes are tables with one row for each
byte value and place, so a convolution is a sum of table rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.common import documents, free_name
from eventmart.session import materialize

FILTERS, WIDTH, STEP = 8, 4, 128
SAMPLE_ROWS, SAMPLE_CHUNKS, EPOCHS = 2_500, 6, 10
THRESHOLD = 0.3
FOLDS = 5
BLOCK = STEP << 11
CHUNK_BYTES = 2 * STEP + WIDTH - 1


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass").ljust(WIDTH, b"\0"), np.uint8)


def chunk_features(data: np.ndarray, pairs: list[np.ndarray]) -> np.ndarray:
    """Mean ReLU response of each filter in each chunk of a whole text.

    Chunks are two steps long and start at every step, so they overlap by half
    and sums over steps serve both. ``pairs`` holds the filters' tables for two
    neighbouring bytes at once. Long texts go in blocks, so memory is bounded.
    """
    code = data[:-1] | data[1:].astype(np.uint16) << 8
    places = len(data) - WIDTH + 1
    sums = []
    for at in range(0, places, BLOCK):
        n = min(BLOCK, places - at)
        steps = -(-n // STEP)
        act = np.zeros((steps * STEP, pairs[0].shape[1]), np.float32)
        np.take(pairs[0], code[at : at + n], axis=0, out=act[:n], mode="clip")
        act[:n] += np.take(pairs[1], code[at + 2 : at + 2 + n], axis=0, mode="clip")
        np.maximum(act, 0, out=act)
        sums.append(np.matmul(np.ones((1, STEP), np.float32), act.reshape(steps, STEP, -1))[:, 0])
    sums = np.concatenate(sums)
    size = np.full((len(sums), 1), STEP, np.float32)
    size[-1] = places - STEP * (len(sums) - 1)
    if len(sums) > 1:
        sums, size = sums[:-1] + sums[1:], size[:-1] + size[1:]
    return sums / size


def pair_tables(model: dict[str, np.ndarray]) -> list[np.ndarray]:
    one, two, three, four = model["tables"]
    return [(b[:, None] + a[None]).reshape(1 << 16, -1) for a, b in ((one + model["bias"], two), (three, four))]


def pooled_features(text: str | None, pairs: list[np.ndarray]) -> np.ndarray:
    """Each filter's response in its strongest chunk of the whole text and its mean response; null counts as empty."""
    chunks = chunk_features(_bytes(text), pairs)
    return np.concatenate([chunks.max(axis=0), chunks.mean(axis=0)])


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score_text(text: str | None, model: dict[str, np.ndarray], pairs: list[np.ndarray]) -> float:
    """Probability that the text is of good quality."""
    return float(_probability(pooled_features(text, pairs) @ model["out"] + model["base"][0]))


def _responses(data: np.ndarray, tables: np.ndarray, bias: np.ndarray) -> np.ndarray:
    places = data.shape[-1] - WIDTH + 1
    out = np.broadcast_to(bias, (*data.shape[:-1], places, len(bias))).copy()
    for j in range(WIDTH):
        out += np.take(tables[j], data[..., j : j + places], axis=0)
    return np.maximum(out, 0, out=out)


def some_chunks(text: str | None) -> list[bytes]:
    """``SAMPLE_CHUNKS`` random chunks from anywhere in the text, the same ones in each run."""
    raw = _bytes(text)
    chunks = max(1, -(-(len(raw) - WIDTH + 1) // STEP) - 1)
    chosen = np.random.default_rng(zlib.crc32(raw)).choice(chunks, SAMPLE_CHUNKS, replace=chunks < SAMPLE_CHUNKS)
    return [raw[a : a + CHUNK_BYTES].tobytes() for a in STEP * chosen]


def train_filters(texts: list[list[bytes]], good: np.ndarray, seed: int = 7) -> dict[str, np.ndarray]:
    """Fit the network by Adam on ``some_chunks`` of each text."""
    rng = np.random.default_rng(seed)
    data = np.frombuffer(b"".join(c.ljust(CHUNK_BYTES, b"\0") for chunks in texts for c in chunks), np.uint8).reshape(len(texts), SAMPLE_CHUNKS, CHUNK_BYTES)
    size = np.array([[len(c) - WIDTH + 1 for c in chunks] for chunks in texts])
    places = np.arange(2 * STEP)
    p = {
        "tables": rng.normal(0, 0.15, (WIDTH, 256, FILTERS)).astype(np.float32),
        "bias": np.zeros(FILTERS, np.float32),
        "out": rng.normal(0, 0.3, 2 * FILTERS).astype(np.float32),
        "base": np.zeros(1, np.float32),
    }
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    step = 0
    for epoch in range(EPOCHS):
        rate = 0.02 * (1 - epoch / EPOCHS) + 0.001
        for rows in np.array_split(rng.permutation(len(data)), max(1, len(data) // 64)):
            x, n = data[rows], size[rows]
            real = (places < n[..., None])[..., None]
            act = _responses(x, p["tables"], p["bias"]) * real
            chunk = act.sum(axis=2) / n[..., None]
            top = chunk.argmax(axis=1)
            pooled = np.concatenate([np.take_along_axis(chunk, top[:, None], 1)[:, 0], chunk.mean(axis=1)], axis=1)
            score = _probability(pooled @ p["out"] + p["base"])
            error = ((score - good[rows]) / len(rows)).astype(np.float32)
            back = error[:, None] * p["out"]
            to_chunk = np.repeat(back[:, None, FILTERS:] / SAMPLE_CHUNKS, SAMPLE_CHUNKS, axis=1)
            np.put_along_axis(to_chunk, top[:, None], np.take_along_axis(to_chunk, top[:, None], 1) + back[:, None, :FILTERS], 1)
            to_act = (to_chunk / n[..., None])[:, :, None] * (act > 0)
            flat = to_act.reshape(-1, FILTERS)
            grads = {"out": pooled.T @ error, "base": error.sum(keepdims=True), "bias": flat.sum(axis=0), "tables": np.zeros_like(p["tables"])}
            for j in range(WIDTH):
                at = x[..., j : j + len(places)].ravel()
                for f in range(FILTERS):
                    grads["tables"][j, :, f] = np.bincount(at, flat[:, f], 256)
            step += 1
            for k, g in grads.items():
                g = g + 1e-4 * p[k]
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                p[k] -= (rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return p


def fit_output(features: np.ndarray, good: np.ndarray, ridge: float = 1.0) -> dict[str, np.ndarray]:
    """The output unit as a logistic regression on pooled features, by Newton's method."""
    middle, spread = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = np.column_stack([(features - middle) / spread, np.ones(len(features))])
    penalty = np.append(np.full(features.shape[1], ridge), 1e-3)
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = _probability(x @ w)
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (good - p) - penalty * w)
    out = w[:-1] / spread
    return {"out": out, "base": np.array([w[-1] - middle @ out])}


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the fold that training never sees."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(FOLDS)) == 0, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[str, np.ndarray]:
    """Train on at most ``sample_rows`` labelled documents outside the held-out fold.

    The sample is the labelled rows with the smallest hashes of their ids, so
    reruns learn the same model. Without labelled rows every score is 0.5. The
    driver gets a few chunks and a few numbers for each of them, however long
    their texts are.
    """
    known = labels.select("doc_id", "quality").where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    chosen = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]), "quality-sample")

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series) -> pd.Series:
        return pd.Series([some_chunks(t) for t in texts])

    rows = sample.select("doc_id", "quality", cut("text").alias("chunks")).toPandas().sort_values("doc_id")
    if not len(rows):
        return {"tables": np.zeros((WIDTH, 256, 1), np.float32), "bias": np.zeros(1, np.float32), "out": np.zeros(2), "base": np.zeros(1)}
    model = train_filters(rows["chunks"].to_list(), rows["quality"].to_numpy(np.float32))

    @F.pandas_udf("array<double>")
    def pooled(texts: pd.Series) -> pd.Series:
        pairs = pair_tables(model)
        return pd.Series([pooled_features(t, pairs).astype(float) for t in texts])

    found = sample.select("doc_id", "quality", pooled("text").alias("features")).toPandas().sort_values("doc_id")
    return model | fit_output(np.stack(found["features"].to_list()), found["quality"].to_numpy(float))


def with_quality(docs: DataFrame, model: dict[str, np.ndarray], name: str = "score") -> DataFrame:
    """``docs`` with the score of each whole text, from 0 to 1."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = pair_tables(model)
        for texts in batches:
            yield pd.Series([score_text(t, model, pairs) for t in texts], dtype="float64")

    return docs.withColumn(name, scores("text"))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Columns doc_id, held_out, score and predicted (1 from ``threshold`` on) for every row of ``docs``.

    Null and empty texts are scored like any other; a null doc_id is not held out.
    """
    scored = with_quality(docs.select("doc_id", "text"), fit_quality_model(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with their columns."""
    name = free_name(docs, "quality_score")
    return with_quality(docs, fit_quality_model(docs, labels), name).where(F.col(name) >= threshold).drop(name)


def read_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of each document, learned from the labelled ones."""
    return score_documents(documents(spark, source_dir), read_labels(spark, source_dir))
