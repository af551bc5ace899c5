"""A quality score from how well a text compresses.

Two Zstandard dictionaries hold what good and bad texts look like.  A text
like the good ones shrinks more under theirs; the difference of the two
sizes, over their sum, becomes a probability by logistic calibration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichspark.llm.samples import held_out, labelled_sample

#: Texts are compressed in pieces of so many bytes, so that the dictionary
#: rather than the text's own beginning explains each piece.
PIECE = 1000
DICTIONARY_BYTES = 110_000
#: Most labelled documents of each kind that the model is fitted on.
SAMPLE_DOCS = 3000


def pieces(text: str | None) -> list[bytes]:
    raw = (text or "").encode()
    return [raw[i:i + PIECE] for i in range(0, len(raw), PIECE)]


def build_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary of what is frequent in the samples; of few samples, their end."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def size_differences(dictionaries: tuple[bytes, bytes]):
    """A function from a text to (bad size - good size) / (their sum)."""
    import zstandard

    bad, good = [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), write_dict_id=False,
                                          write_content_size=False) if len(d) >= 8 else zstandard.ZstdCompressor()
                 for d in dictionaries]

    def difference(text: str | None) -> float:
        parts = pieces(text)
        a = sum(len(bad.compress(p)) for p in parts)
        b = sum(len(good.compress(p)) for p in parts)
        return (a - b) / (a + b) if parts else 0.0

    return difference


def logistic_fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of P(y = 1) by Newton's method with a weak prior."""
    features = np.stack([x, np.ones(len(x))], 1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (y - p) - 1e-3 * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + 1e-3 * np.eye(2)
        weights += np.linalg.solve(curve, slope)
    return float(weights[0]), float(weights[1])


def score_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS,
                  modulus: int = 4, remainder: int = 2) -> DataFrame:
    """Score every document from 0 (bad) to 1 (good).

    ``labels`` has ``doc_id`` and ``quality``.  Labels of documents whose
    CRC-32 leaves ``remainder`` are never learned from (``held_out``).  Half of
    the sample, whole texts of a bounded total size (see ``labelled_sample``), fills the
    dictionaries, the other half calibrates.  Only the
    text decides a score; null and empty texts get the score of a text that
    both dictionaries explain alike, and without any labels every score is 0.5.
    Returns ``doc_id``, ``held_out``, ``score``, ``predicted`` per input row.
    """
    out = held_out(modulus, remainder)
    sample = labelled_sample(docs, labels, "quality", out, sample_docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist()):
                parts = pieces(text)
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(parts), pa.int32()),
                                                  pa.array(parts, pa.binary())], ["label", "piece"])

    found = sample.where("fold < 2").select("label", "text").mapInArrow(cut, "label int, piece binary").toArrow()
    labels_found = found["label"].to_numpy()
    texts = found["piece"].to_pylist()
    dictionaries = tuple(build_dictionary([t for t, l in zip(texts, labels_found) if l == kind]) for kind in (0, 1))

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        difference = size_differences(dictionaries)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([difference(t.as_py()) for t in batch.column(1)], pa.float64())],
                ["key", "difference"])

    known = sample.where("fold >= 2").select("label", "text").mapInArrow(differ, "key int, difference double").toArrow()
    slope, offset = logistic_fit(known["difference"].to_numpy(), known["key"].to_numpy().astype(float))

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(differ, f"key {kind}, difference double")
    score = 1 / (1 + F.exp(-(F.col("difference") * slope + offset)))
    return (scored.select(F.col("key").alias("doc_id"), score.alias("score"))
            .select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))
