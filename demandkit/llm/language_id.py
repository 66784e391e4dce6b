"""Language identification with a small convolutional network over bytes, trained in NumPy.

A text is read as windows of ``WINDOW`` bytes. Filters of several widths run
over each window; their strongest responses feed a softmax over the languages.
A text's language is the one with the highest mean probability over all of its
windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Bytes of a window; filter widths in bytes; filters of each width; numbers that stand for a byte.
WINDOW, WIDTHS, FILTERS, EMBEDDING = 256, (2, 3, 4), 16, 8
#: The network learns from at most this many documents of each language and this many windows of each.
SAMPLE_DOCUMENTS, SAMPLE_WINDOWS = 400, 6
EPOCHS, BATCH, RATE = 6, 64, 0.01
UNKNOWN = "und"
_SIGN = re.compile(r"[^\W\d_]")  # letters, and numbers such as fractions
_BATCH_WINDOWS = 512


@dataclass
class ByteNetwork:
    """Weights of the network and the languages it tells apart."""

    languages: list[str]
    embedding: np.ndarray        # 256 x EMBEDDING
    filters: list[np.ndarray]    # per width: (width * EMBEDDING) x FILTERS
    biases: list[np.ndarray]
    output: np.ndarray           # (len(WIDTHS) * FILTERS) x languages
    output_bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, *self.biases, self.output, self.output_bias]

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest response of every filter in every window, and where it occurs."""
        responses, places = [], []
        for width, filters, bias in zip(WIDTHS, self.filters, self.biases):
            # A filter over embedded bytes is a sum of one table look-up per byte.
            tables = [self.embedding @ filters[i * EMBEDDING:(i + 1) * EMBEDDING] for i in range(width)]
            length = windows.shape[1] - width + 1
            sums = tables[0][windows[:, :length]]
            for i in range(1, width):
                sums += tables[i][windows[:, i:i + length]]
            place = sums.argmax(1)
            places.append(place)
            responses.append(np.maximum(np.take_along_axis(sums, place[:, None], 1)[:, 0] + bias, 0))
        return np.concatenate(responses, 1), places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return _softmax(self.pooled(windows)[0] @ self.output + self.output_bias)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def has_letter(text: str) -> bool:
    return any(sign[0].isalpha() for sign in _SIGN.finditer(text))


def windows_of(data: bytes) -> np.ndarray:
    """A text's bytes as rows of ``WINDOW``; the last row is filled up with spaces."""
    rows = np.full((max(1, -(-len(data) // WINDOW)), WINDOW), 0x20, dtype=np.uint8)
    rows.reshape(-1)[:len(data)] = np.frombuffer(data, dtype=np.uint8)
    return rows


def train(windows: list[bytes], languages: list[str], seed: int = 5) -> ByteNetwork:
    """Fit the network to labelled windows of texts with Adam on the cross entropy."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    x, y = np.concatenate([windows_of(w) for w in windows]), np.array([names.index(language) for language in languages])
    scaled = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    net = ByteNetwork(names, rng.standard_normal((256, EMBEDDING)).astype(np.float32),
                      [scaled(w * EMBEDDING, FILTERS) for w in WIDTHS], [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
                      scaled(len(WIDTHS) * FILTERS, len(names)), np.zeros(len(names), np.float32))
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in net.weights()]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(x))
        for at in range(0, len(order), BATCH):
            part = order[at:at + BATCH]
            step += 1
            for weight, slope, (mean, square) in zip(net.weights(), _slopes(net, x[part], y[part]), moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                weight -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def _slopes(net: ByteNetwork, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradient of the mean cross entropy for each array of ``net.weights()``."""
    pooled, places = net.pooled(x)
    error = _softmax(pooled @ net.output + net.output_bias)
    error[np.arange(len(y)), y] -= 1
    error /= len(y)
    back = (error @ net.output.T) * (pooled > 0)
    embedding, filters, biases = np.zeros_like(net.embedding), [], []
    for k, (width, place) in enumerate(zip(WIDTHS, places)):
        own = back[:, k * FILTERS:(k + 1) * FILTERS]
        # Only the strongest place of each filter has a gradient: windows x filters x width bytes.
        seen = x[np.arange(len(x))[:, None, None], place[:, :, None] + np.arange(width)]
        filters.append(np.einsum("nfwe,nf->wef", net.embedding[seen], own).reshape(width * EMBEDDING, FILTERS))
        biases.append(own.sum(0))
        shaped = net.filters[k].reshape(width, EMBEDDING, FILTERS)
        np.add.at(embedding, seen, np.einsum("wef,nf->nfwe", shaped, own))
    return [embedding, *filters, *biases, pooled.T @ error, error.sum(0)]


def learn_languages(labelled: DataFrame) -> ByteNetwork | None:
    """Train on a bounded sample of ``labelled`` (``doc_id``, ``text``, ``lang``); None without usable rows.

    At most ``SAMPLE_DOCUMENTS`` documents of each language are used, chosen by
    a hash of their id, and of each up to ``SAMPLE_WINDOWS`` windows from anywhere in
    its text. Only these windows reach the driver.
    """
    labelled = labelled.where("lang IS NOT NULL").where(F.col("text").rlike(r"\p{L}"))
    # One number per language, as the network has one output for each.
    counts = dict(labelled.groupBy("lang").count().collect())
    if not counts:
        return None
    # First thin each language out to a few times the sample, then take the sample exactly.
    draw, space = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)), float(1 << 40)
    bounds = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, 4 * SAMPLE_DOCUMENTS * space / n)))
    thinned = labelled.select("doc_id", "lang", "text", draw.alias("draw")).where(F.col("draw") <= bounds[F.col("lang")])
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id"))
    chosen = thinned.withColumn("rank", rank).where(F.col("rank") <= SAMPLE_DOCUMENTS).withColumn("data", F.encode("text", "UTF-8"))
    count = F.ceil(F.octet_length("data") / WINDOW)
    places = F.array_sort(F.array_distinct(F.array(*(F.pmod(F.xxhash64("doc_id", F.lit(i)), count) for i in range(SAMPLE_WINDOWS)))))
    rows = chosen.select("lang", "rank", "data", F.explode(places).alias("place")).select(
        "lang", "rank", "place", F.substring("data", (F.col("place") * WINDOW + 1).cast("int"), F.lit(WINDOW)).alias("window"))
    rows = rows.orderBy("lang", "rank", "place").collect()
    return train([bytes(r["window"]) for r in rows], [r["lang"] for r in rows])


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, predicted from the whole ``text`` alone.

    ``score`` is the mean probability of the predicted language. A text that is
    null or has no letter gets ``und`` and score 0, as does every text without a
    network. Existing columns of these names are replaced; all others and
    repeated rows stay as they are. An empty table gives an empty result.
    """
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [(UNKNOWN, 0.0)] * len(texts)
            usable = [i for i, t in enumerate(texts) if network and t is not None and has_letter(t)]
            waiting: list[tuple[int, np.ndarray]] = []
            for i in usable:
                rows = windows_of(texts.iloc[i].encode("utf-8", "surrogatepass"))
                if len(rows) > _BATCH_WINDOWS:
                    parts = np.array_split(rows, -(-len(rows) // _BATCH_WINDOWS))
                    total = sum(network.probabilities(p).sum(0) for p in parts)
                    found[i] = _best(network, total / len(rows))
                    continue
                waiting.append((i, rows))
                if sum(len(r) for _, r in waiting) >= _BATCH_WINDOWS:
                    _decide(network, waiting, found)
                    waiting = []
            if waiting:
                _decide(network, waiting, found)
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    label = F.pandas_udf(predict, "lang_pred string, score double")
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.select(*kept, label("text").alias("__label")).select(*kept, "__label.*")


def _best(network: ByteNetwork, mean: np.ndarray) -> tuple[str, float]:
    return network.languages[int(mean.argmax())], float(min(1.0, mean.max()))


def _decide(network: ByteNetwork, waiting: list[tuple[int, np.ndarray]], found: list[tuple[str, float]]) -> None:
    sizes = [len(rows) for _, rows in waiting]
    sums = np.add.reduceat(network.probabilities(np.concatenate([rows for _, rows in waiting])), np.cumsum([0, *sizes[:-1]]))
    for (i, _), total, size in zip(waiting, sums, sizes):
        found[i] = _best(network, total / size)
