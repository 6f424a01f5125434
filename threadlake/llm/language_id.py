"""Language identification with string kernels.

The kernel of two texts is the number of character n-grams (1 to 4 characters) present in
both, divided by the root of the product of their own numbers: a blended-spectrum
presence kernel.  N-grams are hashed to GRAMS places, so a text of any length is one row
of bits.  A Nystroem map on a few landmark texts approximates the kernel, and one ridge
regression for each language, against the rest, is fitted on the mapped texts.

A prediction is linear in the kernel values and a kernel value is linear in the bits, so
landmarks and regression fold into one weight for each n-gram and language.  Texts are
then scored in batches by one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAMS = 1 << 16
ORDERS = 4
# The fit uses about this many labelled texts of each language.
SAMPLE_PER_LANGUAGE = 400
# Landmarks in all, dealt equally to the languages; each has LEAST_LANDMARKS if it has the texts.
LANDMARKS = 240
LEAST_LANDMARKS = 2
# Tasks that compute the sampled texts' kernel values.
FIT_TASKS = 8
RIDGE = 1e-3
UNDETERMINED = "und"
_BATCH = 64
# Texts scored at once; each takes four bytes for every n-gram place.
_SCORED = 8


def mark_grams(text: str, row: np.ndarray) -> None:
    """Set ``row`` at the place of every n-gram of the whole text, in lower case."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    hashed = np.zeros(len(codes), np.uint64)
    for order in range(min(ORDERS, len(codes))):
        hashed = hashed[:len(codes) - order] * np.uint64(0x100000001B3) + codes[order:]
        mixed = (hashed + np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15)
        row[(mixed >> np.uint64(48)).astype(np.int64)] = 1


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row for each n-gram place and a column for each language."""
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, present: np.ndarray) -> np.ndarray:
        size = np.sqrt(np.maximum(present.sum(axis=1), 1))
        return present @ self.weights / size[:, None] + self.bias


def _near(texts: list[str], marks: np.ndarray) -> np.ndarray:
    """Kernel values of texts and landmarks; ``marks`` has a scaled row of bits for each landmark."""
    present = np.zeros((len(texts), GRAMS), np.float32)
    for row, text in zip(present, texts):
        mark_grams(text, row)
    return (present @ marks.T / np.sqrt(np.maximum(present.sum(axis=1), 1))[:, None]).astype(np.float64)


def _scaled(packed: np.ndarray) -> np.ndarray:
    marks = np.unpackbits(packed, axis=1).astype(np.float32)
    marks /= np.sqrt(np.maximum(marks.sum(axis=1), 1))[:, None]
    return marks


def _products(packed: np.ndarray, to_features: np.ndarray, languages: list[str]):
    """Sums over a task's texts: features by features, and features and texts of each language."""
    place = {lang: k for k, lang in enumerate(languages)}

    def run(batches):
        marks, width = _scaled(packed), to_features.shape[1] + 1
        square, by_language = np.zeros((width, width)), np.zeros((len(languages), width))
        for batch in batches:
            for at in range(0, len(batch), _BATCH):
                part = batch.slice(at, _BATCH)
                near = _near(part.column("text").to_pylist(), marks)
                features = np.column_stack([near @ to_features, np.ones(len(near))])
                square += features.T @ features
                np.add.at(by_language, [place[lang] for lang in part.column("lang").to_pylist()], features)
        yield pa.RecordBatch.from_pydict({"square": pa.array([square.tobytes()], pa.binary()),
                                          "languages": pa.array([by_language.tobytes()], pa.binary())})
    return run


def _landmarks(rows: DataFrame, per_language: int) -> np.ndarray:
    """Packed bits of up to ``per_language`` distinct texts of every language, at least one of each."""
    rows = rows.withColumn("_hash", F.xxhash64("text"))
    # The least hash in each of a language's slots; slots are filled by chance.
    slot = F.pmod(F.xxhash64("_hash"), F.lit(per_language))
    chosen = rows.groupBy("lang", slot.alias("_slot")).agg(F.min("_hash").alias("_hash")).select("lang", "_hash")

    @F.arrow_udf("binary")
    def bits(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            row = np.zeros(GRAMS, np.uint8)
            mark_grams(text, row)
            out.append(np.packbits(row).tobytes())
        return pa.array(out, pa.binary())

    # As many rows as landmarks: a small, bounded broadcast.
    texts = (rows.join(F.broadcast(chosen), ["lang", "_hash"]).groupBy("lang", "_hash")
             .agg(F.first("text").alias("text")))
    found = texts.select("lang", "_hash", bits("text").alias("bits")).collect()
    return np.stack([np.frombuffer(r["bits"], np.uint8) for r in sorted(found, key=lambda r: (r["lang"], r["_hash"]))])


def fit_languages(labelled: DataFrame, seed: int = 11) -> LanguageModel | None:
    """Learn every language from ``text`` and ``lang``; rows that lack either are left out.

    The regression uses a random sample, equally large for each language however common it is.
    None if no row is left.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = rows.groupBy("lang").count().collect()
    if not counts:
        return None
    languages = sorted(r["lang"] for r in counts)
    packed = _landmarks(rows, max(LEAST_LANDMARKS, LANDMARKS // len(languages)))
    marks = _scaled(packed)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    sound = values > 1e-6 * values.max()
    to_features = vectors[:, sound] / np.sqrt(values[sound])

    rates = labelled.sparkSession.createDataFrame(
        [(r["lang"], min(1.0, SAMPLE_PER_LANGUAGE / r["count"])) for r in counts], "lang string, _rate double")
    sample = (rows.withColumn("_chance", F.rand(seed)).join(F.broadcast(rates), "lang")
              .where("_chance < _rate").select("text", "lang").repartition(FIT_TASKS))
    sums = sample.mapInArrow(_products(packed, to_features, languages), "square binary, languages binary").collect()
    width = to_features.shape[1] + 1
    square = sum(np.frombuffer(r["square"]).reshape(width, width) for r in sums)
    by_language = sum(np.frombuffer(r["languages"]).reshape(-1, width) for r in sums)
    # One against the rest: 1 for a language's own texts and -1 for all others.
    wanted = (2 * by_language - by_language.sum(axis=0)).T
    ridge = RIDGE * square[-1, -1] * np.eye(width)
    ridge[-1, -1] = 0
    solved = np.linalg.lstsq(square + ridge, wanted, rcond=None)[0]
    return LanguageModel(languages, (marks.T @ (to_features @ solved[:-1])).astype(np.float32),
                         solved[-1].astype(np.float32))


def _predictions(texts: pa.Array, model: LanguageModel | None) -> pa.StructArray:
    lang, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    present, rows = np.zeros((_SCORED, GRAMS), np.float32), []

    def score_rows():
        found = model.scores(present)
        for k, best, value in zip(rows, found.argmax(axis=1), found.max(axis=1)):
            lang[k], score[k] = model.languages[best], min(1.0, max(0.0, (1 + value) / 2))
        present.fill(0)
        rows.clear()

    # One text at a time: all of them as Python strings take several times their bytes.
    for k, text in enumerate(texts if model is not None else ()):
        text = text.as_py()
        if text and any(map(str.isalpha, text)):
            mark_grams(text, present[len(rows)])
            rows.append(k)
            if len(rows) == _SCORED:
                score_rows()
    if rows:
        score_rows()
    return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang", "score"])


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the whole ``text`` alone.

    ``und`` with score 0 where the text is null or has no letter, or nothing was learned.
    """
    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return _predictions(texts, model)

    return (docs.withColumn("_found", predict("text"))
            .withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")})
            .drop("_found"))
