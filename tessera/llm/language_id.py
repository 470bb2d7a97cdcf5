"""Language identification with string kernels.

Two texts are alike if they share character n-grams. The kernel counts the n-grams of one to
three bytes (a blended spectrum) that are present in both lower-cased texts, over those that
occur in the landmark texts, and normalises by the texts' own counts. A Nyström map turns the
kernel values against the landmarks into features, and kernel ridge regression fits one score
per language against the rest. Whole blocks of texts are scored as matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import in_small_batches, text_blocks

UNDETERMINED = "und"
SPACE = (1 << 24) + (1 << 16) + (1 << 8)  # room for the codes of all n-grams of one, two and three bytes


def ngram_codes(data: np.ndarray) -> Iterator[np.ndarray]:
    """Codes of the n-grams of one, two and three bytes that start at each position."""
    one = data.astype(np.int32)
    two = (one[:-1] << 8) | one[1:]
    yield one + (1 << 24)
    yield two + (1 << 24) + 256
    yield (two[:-1] << 8) | one[2:]


def present_ngrams(text: str) -> np.ndarray:
    """Sorted codes of the distinct n-grams of one whole text."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    return np.unique(np.concatenate([np.unique(codes) for codes in ngram_codes(data)])) if len(data) else np.empty(0, np.int32)


@dataclass
class LanguageModel:
    """Scores of languages from n-gram presence.

    ``codes`` are the n-grams of the landmarks, ``landmarks`` (n-grams x landmarks) holds
    which landmark has which, scaled by the landmarks' norms, and ``weights`` (landmarks x
    languages) are the ridge coefficients behind the Nyström map.
    """

    languages: list[str]
    codes: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def kernel(self, present: np.ndarray) -> np.ndarray:
        """Normalised kernel values of texts (rows of presence flags) against the landmarks."""
        norms = np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
        return (present @ self.landmarks) / norms

    def scores(self, present: np.ndarray) -> np.ndarray:
        return self.kernel(present) @ self.weights


def flags(codes: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    """Presence of each of ``codes`` in each text."""
    return np.stack([np.isin(codes, t, assume_unique=True) for t in texts]).astype(np.float32)


def fit_language_model(examples: list[tuple[str, np.ndarray]], landmarks: int = 96, ridge: float = 1e-2,
                       least: int = 8) -> LanguageModel:
    """Fit on (language, n-gram codes) examples.

    Landmarks are dealt evenly to the languages, ``least`` or more to each that has as many different
    examples. A hash of the n-grams chooses them, so texts of any length can be landmarks.
    """
    languages = sorted({lang for lang, _ in examples})
    own = {lang: [codes for known, codes in examples if known == lang and len(codes)] for lang in languages}
    languages = [lang for lang in languages if own[lang]]
    if not languages:
        return LanguageModel([], np.empty(0, np.int32), np.zeros((0, 0), np.float32), np.zeros((0, 0), np.float32))
    share = max(least, landmarks // len(languages))
    marks = [np.frombuffer(codes, np.int32) for lang in languages
             for codes in sorted({codes.tobytes() for codes in own[lang]}, key=xxhash.xxh64_intdigest)[:share]]
    codes = np.unique(np.concatenate(marks))
    present = flags(codes, marks)
    model = LanguageModel(languages, codes, (present / np.sqrt(present.sum(axis=1, keepdims=True))).T.copy(),
                          np.eye(len(marks), dtype=np.float32))
    values, vectors = np.linalg.eigh(model.kernel(present).astype(np.float64))
    kept = values > 1e-6 * values.max()
    nystroem = vectors[:, kept] / np.sqrt(values[kept])
    features = model.kernel(flags(codes, [c for lang in languages for c in own[lang]])) @ nystroem
    of = np.repeat(np.arange(len(languages)), [len(own[lang]) for lang in languages])
    targets = (of[:, None] == np.arange(len(languages))).astype(np.float64)
    balance = np.sqrt(1 / np.bincount(of))[of][:, None]  # each language weighs the same
    a, b = features * balance, targets * balance
    coefficients = np.linalg.solve(a.T @ a + ridge * np.eye(a.shape[1]), a.T @ b)
    model.weights = (nystroem @ coefficients).astype(np.float32)
    return model


def training_examples(docs: DataFrame, usable: Column, per_language: int) -> list[tuple[str, np.ndarray]]:
    """N-gram codes of at most ``per_language`` labelled texts of each language.

    Which texts are taken depends on a hash of their ids alone. Only ids and languages are
    ranked; the texts are then read for the chosen ids, and their n-grams taken on executors.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where(usable & F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "lang")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
              .select("doc_id").distinct())
    ids = [row.doc_id for row in chosen.collect()]  # at most per_language for each language

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [present_ngrams(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["lang", "codes"])

    rows = (docs.where(usable & F.col("doc_id").isin(ids) & F.col("lang").isNotNull() & F.col("text").isNotNull())
            .select("lang", "text").mapInArrow(take, "lang string, codes array<int>").toArrow())
    examples = [(lang, np.array(codes, np.int32)) for lang, codes in
                zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True)]
    return sorted(examples, key=lambda x: (x[0], x[1].tobytes()))


def predict_language(docs: DataFrame, usable: Column | None = None, per_language: int = 150,
                     landmarks: int = 96, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs`` (doc_id, text, lang and any other columns).

    The model learns from at most ``per_language`` texts of each ``lang`` value among the rows
    where ``usable`` holds; every whole text is then scored from its characters alone. ``score``
    is the lead of the best language over the second, from 0 to 1. A text that is NULL or has
    no letter gets ``und`` and 0, as do all texts if there is nothing to learn from. ``keep``
    names the columns to return besides (default: all). Repeated rows and ids keep their rows.
    """
    usable = F.lit(True) if usable is None else usable
    model = fit_language_model(training_examples(docs, usable, per_language), landmarks)
    kept = docs.columns if keep is None else keep

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(SPACE, len(model.codes), np.min_scalar_type(len(model.codes)))  # codes of no landmark share a last column
        place[model.codes] = np.arange(len(model.codes))
        for block in text_blocks(batches):
            texts = pc.fill_null(block.column("row_text"), "")
            lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            best = np.zeros(block.num_rows, np.int64)
            lead = np.zeros(block.num_rows)
            lowered = pc.utf8_lower(texts)
            for start in range(0, block.num_rows, 64) if model.languages else ():
                rows = lowered.slice(start, 64)
                present = np.zeros((len(rows), len(model.codes) + 1), np.float32)
                for row, text in zip(present, rows, strict=True):
                    data = np.frombuffer(text.as_buffer(), np.uint8)
                    for codes in ngram_codes(data) if len(data) else ():
                        row[place[codes]] = 1
                scores = model.scores(present[:, :-1])
                order = np.sort(scores, axis=1)
                best[start:start + len(rows)] = scores.argmax(axis=1)
                lead[start:start + len(rows)] = order[:, -1] - (order[:, -2] if scores.shape[1] > 1 else 0)
            known = lettered & bool(model.languages)
            names = np.array([*model.languages, UNDETERMINED], object)
            chosen = names[np.where(known, best, len(model.languages))]
            yield pa.RecordBatch.from_arrays(
                [*(block.column(i) for i in range(block.num_columns - 1)), pa.array(chosen, pa.string()),
                 pa.array(np.where(known, np.clip(lead, 0, 1), 0.0))],
                [*block.schema.names[:-1], "lang_pred", "score"])

    rows = in_small_batches(docs).select(*(F.col(c).alias(f"c{i}") for i, c in enumerate(kept)), F.col("text").alias("row_text"))
    schema = ", ".join(f"c{i} {rows.schema[f'c{i}'].dataType.simpleString()}" for i in range(len(kept)))
    out = rows.mapInArrow(predict, ", ".join(filter(None, [schema, "lang_pred string, score double"])))
    return out.toDF(*kept, "lang_pred", "score")
