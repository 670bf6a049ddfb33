"""Quality scores from how well a text compresses beside good and beside bad examples.

Two zstandard dictionaries are built from labelled texts, one of each class. A text is cut
into pieces; each is compressed with either dictionary, and the difference of the sizes,
relative to the larger size and to the piece, says which class it resembles. A logistic
model, fitted on labelled texts that are not in the dictionaries, turns the mean and the
worst piece's figures into a score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 1000
DICTIONARY_BYTES = 1 << 18
LEVEL = 3


@dataclass
class QualityModel:
    """Dictionaries of good and bad text, and the logistic model over their figures."""

    dictionaries: tuple[bytes, bytes] | None
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def scores(self, figures: np.ndarray) -> np.ndarray:
        z = np.c_[(figures - self.centre) / self.spread, np.ones(len(figures))] @ self.weights
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


N_FIGURES = 7


class _Figures:
    """Compressed-size figures of a text."""

    def __init__(self, dictionaries: tuple[bytes, bytes]):
        self.compressors = []
        for data in dictionaries:
            d = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=d, write_content_size=False, write_checksum=False, write_dict_id=False))

    def __call__(self, text: str | None) -> np.ndarray:
        data = (text or "").encode()
        # Pieces overlap at the end, so that the last one is as long as the others.
        starts = range(0, max(1, len(data)), PIECE_BYTES)
        pieces = [data[i : i + PIECE_BYTES] for i in starts]
        if len(pieces) > 1 and len(pieces[-1]) < PIECE_BYTES // 2:
            pieces[-1] = data[-PIECE_BYTES:]
        good, bad = (np.array([len(c.compress(p)) for p in pieces]) for c in self.compressors)
        size = np.array([len(p) for p in pieces]) + 20.0
        relative, per_byte, ratio = (bad - good) / np.maximum(good, bad), (bad - good) / size, good / size
        return np.array([relative.mean(), relative.min(), per_byte.mean(), per_byte.min(), ratio.mean(), ratio.min(),
                         (bad.sum() - good.sum()) / size.sum()])


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, spread and weights of a ridge-penalised logistic regression, by Newton steps."""
    centre, spread = x.mean(0), x.std(0) + 1e-9
    z = np.c_[(x - centre) / spread, np.ones(len(x))]
    w, ridge = np.zeros(z.shape[1]), 1e-3 * len(y) * np.eye(z.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, z.T @ (p - y) + ridge @ w)
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return centre, spread, w


def _figure_rows(dictionaries: tuple[bytes, bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        figures = _Figures(dictionaries)
        for batch in batches:
            rows = [figures(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.list_(pa.float64()))], ["label", "figures"])

    return run


def fit(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", max_rows: int = 12_000) -> QualityModel:
    """Learn from the labelled documents (1 good, 0 bad; other and null labels are left out).

    At most `max_rows` labelled rows are used, those first by a hash of their id; that bound
    holds for what is broadcast and for what reaches the driver. Half of them give the
    dictionaries, each text a piece of `PIECE_BYTES` from a place that its id sets; the other
    half fit the score. Without examples of both classes every score is the share of good
    ones (0.5 if there is no label).
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)")
        .orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    )
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    half = F.xxhash64(F.lit("half"), "id")
    place = F.pmod(F.xxhash64(F.lit("place"), "id"), F.greatest(F.lit(1), F.length("text") - PIECE_BYTES)).cast("int") + 1
    pieces = (
        rows.where((half % 2 == 0) & (F.length("text") > 0)).select("label", "id", F.substring("text", place, F.lit(PIECE_BYTES)).alias("piece"))
        .orderBy(half, "id").toPandas()
    )
    data = tuple("".join(pieces.piece[pieces.label == label]).encode()[:DICTIONARY_BYTES] for label in (1, 0))
    sample = None
    if min(map(len, data)) >= 8:
        sample = rows.where(half % 2 != 0).select("text", "label").mapInArrow(_figure_rows(data), "label int, figures array<double>").toPandas()
    if sample is None or sample.label.nunique() < 2:
        share = labels.where(F.col(label_col).isin(0, 1)).agg(F.avg(F.col(label_col).cast("int"))).first()[0]
        share = 0.5 if share is None else min(max(share, 1e-6), 1 - 1e-6)
        return QualityModel(None, np.zeros(N_FIGURES), np.ones(N_FIGURES), np.r_[np.zeros(N_FIGURES), np.log(share / (1 - share))])
    return QualityModel(data, *_logistic(np.stack(sample.figures), sample.label.to_numpy(float)))


def _score_rows(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        figures = _Figures(m.dictionaries) if m.dictionaries else lambda text: np.zeros(N_FIGURES)
        for batch in batches:
            x = np.array([figures(t) for t in batch.column(batch.num_columns - 1).to_pylist()]).reshape(-1, N_FIGURES)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(m.scores(x))], [*batch.schema.names[:-1], "score"])

    return run


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row of `docs` over its whole text: (id_col, score), higher for good text.

    A null or empty text has the figures of an empty piece and gets their score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(id_col, F.col(text_col).alias("text"))
    return rows.mapInArrow(_score_rows(shared), f"`{id_col}` {rows.schema[0].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: QualityModel, at_least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of `docs`, unchanged, whose text scores `at_least` so much."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        figures = _Figures(m.dictionaries) if m.dictionaries else lambda text: np.zeros(N_FIGURES)
        for batch in batches:
            x = np.array([figures(t) for t in batch.column(at).to_pylist()]).reshape(-1, N_FIGURES)
            yield batch.filter(pa.array(m.scores(x) >= at_least))

    return docs.mapInArrow(run, docs.schema)
