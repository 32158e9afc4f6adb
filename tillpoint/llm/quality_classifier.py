"""Text quality from compression: which labelled corpus does a text compress better with?

Two Zstandard dictionaries are built, one from good and one from bad labelled texts. A whole
text is compressed with each; the difference of the two sizes, normalised by the text's
length, tells which corpus it resembles. A calibration fitted on other labelled texts turns
it into the probability of a good text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from tillpoint.llm.training import Calibration
from tillpoint.llm.words import blocks, text_buffers

LEVEL = 3


@dataclass
class QualityModel:
    """Dictionary contents (64 KB each unless asked otherwise) and the calibration."""

    good: bytes
    bad: bytes
    calibration: Calibration | None = None

    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        return tuple(_compressor(d) for d in (self.good, self.bad))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content)
    dictionary.precompute_compress(LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False)


def compression_features(column: pa.Array, compressors: tuple) -> np.ndarray:
    """Per text: size difference by the larger size and by length, best ratio, log length."""
    data, bounds = text_buffers(column)
    view = memoryview(data)
    good, bad = (np.array([len(c.compress(view[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], float)
                 for c in compressors)
    length = np.maximum(np.diff(bounds), 1)
    return np.column_stack([(good - bad) / np.maximum(good, bad), (good - bad) / length,
                            np.minimum(good, bad) / length, np.log1p(np.diff(bounds))])


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train one."""
    samples = [t[i:i + 4096] for t in texts for i in range(0, len(t), 4096)]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:] or b"\n" * 8


def train(rows: list[tuple[str, int]], dictionary_bytes: int = 1 << 16) -> QualityModel:
    """Builds the dictionaries from every other labelled text and calibrates on the rest."""
    groups = {y: [t for t, label in rows if label == y] for y in (1, 0)}
    model = QualityModel(*(_dictionary([t.encode() for t in groups[y][::2]], dictionary_bytes) for y in (1, 0)))
    rest = [(t, y) for y in (1, 0) for t in groups[y][1::2]] or [("", 1)]
    truth = np.array([y for _, y in rest], dtype=float)
    features = compression_features(pa.array([t for t, _ in rest]), model.compressors())
    model.calibration = Calibration(features, truth)
    return model


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Adds the probability that a row's whole text is a good one.

    Null texts are scored as empty ones. Other columns pass through; one already named like
    the score is replaced.
    """
    kept = documents.drop(score)
    shared = documents.sparkSession.sparkContext.broadcast(model)  # two dictionaries of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = shared.value.compressors()
        for block in blocks(batches, text):
            features = compression_features(block.column(text), compressors)
            yield block.append_column(score, pa.array(shared.value.calibration(features)))

    return kept.mapInArrow(run, StructType([*kept.schema, StructField(score, DoubleType())]))
