"""Expected severity of toxic language by cumulative-link ordinal regression.

The model reads which marking words and word stems a text holds.  One weight for
each of them is shared by all severity grades; the grades differ in their
thresholds alone: P(grade >= g) = sigmoid(weights . features - threshold g).  The
expected severity is the sum of these probabilities.

Only whether a text is toxic need be known of the training texts.  Toxic texts
that hold several marked words have the higher grade, those with one or two the
lower, all others grade 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import stored

# Bounds of the training sample and of the model's vocabulary.
TRAINING_ROWS = 12_000
FEATURES = 2_000
# Lengths of the word stems that count as features, besides whole words.
STEM_LETTERS = (3, 4, 5, 6, 7, 8)
# Marked words from which on a toxic text has the higher grade.
SEVERE_WORDS = 3
GRADES = 2
# Expected severity from which on a text is rejected.
REJECT_SEVERITY = 0.5

_WORD = re.compile(r"[^\W\d_]+")


def _features(word: str) -> list[str]:
    """A whole word, ended by a mark, and its stems."""
    return [word + "$", *(word[:n] for n in STEM_LETTERS if len(word) > n)]


@dataclass
class SeverityModel:
    """weights: of each feature; thresholds: of each grade above 0, ascending."""

    weights: dict[str, float]
    thresholds: list[float]

    def score(self, text: str | None, known: dict[str, tuple[str, ...]]) -> float:
        """known: the features of each word met so far, filled in here."""
        found = set()
        for word in set(_WORD.findall(text.lower())) if text else ():
            if (own := known.get(word)) is None:
                own = known[word] = tuple(f for f in _features(word) if f in self.weights)
            found.update(own)
        strength = sum(self.weights[f] for f in sorted(found))
        return float(sum(1 / (1 + np.exp(np.clip(t - strength, -50, 50))) for t in self.thresholds))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, features: int, grade_count: int, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds by gradient descent on the logistic loss.

    rows and columns: where the sparse 0/1 feature matrix has a one.  Each
    threshold is a binary question, grade >= g or not, under the same weights.
    """
    n = max(1, len(grades))
    asked = np.arange(1, grade_count + 1)
    above = (grades[:, None] >= asked).astype(float)
    weights, thresholds = np.zeros(features), 2.0 + np.arange(grade_count, dtype=float)
    moment, scale = np.zeros(features + grade_count), np.zeros(features + grade_count)
    for step in range(1, steps + 1):
        strength = np.bincount(rows, weights[columns], minlength=len(grades))
        error = 1 / (1 + np.exp(np.clip(thresholds - strength[:, None], -50, 50))) - above
        gradient = np.concatenate([np.bincount(columns, error.sum(1)[rows], minlength=features) / n + 1e-4 * weights, -error.sum(0) / n])
        moment = 0.9 * moment + 0.1 * gradient
        scale = 0.999 * scale + 0.001 * gradient**2
        change = 0.1 * moment / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.999**step)) + 1e-8)
        weights, thresholds = weights - change[:features], np.maximum.accumulate(thresholds - change[features:])
    return weights, thresholds


def fit_severity(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, features: int = FEATURES) -> SeverityModel:
    """Learn the marking words and stems, and their weights.

    documents: doc_id and text.  labels: doc_id and toxic (0 or 1).  At most
    ``training_rows`` labelled texts are used, chosen by a hash of doc_id.  Texts
    without a label, labels without a text and null labels take no part.
    Without toxic examples every text has severity near 0.
    """
    chosen = (
        labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    )
    texts = stored(documents.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["doc_id"]).select("text", "toxic"), "toxicity")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                seen[toxic > 0].update({f for w in set(_WORD.findall((text or "").lower())) for f in _features(w)})
        for toxic, counter in enumerate(seen):
            names = list(counter)
            for at in range(0, len(names), 50_000):
                part = names[at : at + 50_000]
                yield pa.RecordBatch.from_pydict({"feature": part, "toxic": [toxic] * len(part), "texts": [counter[f] for f in part]}, pa.schema([("feature", pa.string()), ("toxic", pa.int32()), ("texts", pa.int64())]))

    sizes = {r["toxic"]: r["n"] for r in texts.groupBy((F.col("toxic") > 0).cast("int").alias("toxic")).agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    # A feature marks toxic texts if it is far more frequent there, by more than chance allows.
    in_toxic, in_clean = F.coalesce("1", F.lit(0)), F.coalesce("0", F.lit(0))
    share = (in_toxic + 0.0) / max(1, toxic), (in_clean + 1.0) / max(1, clean + 1)
    best = (
        texts.mapInArrow(count, "feature string, toxic int, texts long")
        .groupBy("feature").pivot("toxic", [0, 1]).sum("texts")
        .select("feature", (share[0] * F.log(share[0] / share[1])).alias("gain"))
        .where((in_toxic >= 3) & (share[0] > 5 * share[1]))
        .orderBy(F.desc("gain"), "feature").limit(features)
    ).collect()
    vocabulary = {r["feature"]: i for i, r in enumerate(best)}

    @F.pandas_udf("struct<features:array<int>,words:int>")
    def marks(batch: pd.Series) -> pd.DataFrame:
        found = [[{vocabulary[f] for f in _features(w) if f in vocabulary} for w in set(_WORD.findall((t or "").lower()))] for t in batch]
        return pd.DataFrame({"features": [sorted(set().union(*x)) for x in found], "words": [sum(map(bool, x)) for x in found]})

    sample = texts.select("toxic", marks("text").alias("m")).select("toxic", "m.*").orderBy("toxic", "words", "features").collect()
    grades = np.array([(1 + (r["words"] >= SEVERE_WORDS)) * (r["toxic"] > 0) for r in sample], int)
    rows = np.repeat(np.arange(len(sample)), [len(r["features"]) for r in sample])
    columns = np.array([f for r in sample for f in r["features"]], int)
    weights, thresholds = fit_ordinal(rows, columns, grades, len(vocabulary), GRADES)
    return SeverityModel({f: float(weights[i]) for f, i in vocabulary.items()}, thresholds.tolist())


def severity(text: Column, model: SeverityModel) -> Column:
    """Expected severity of whole texts, from 0 to the number of grades above 0.

    Null and empty texts hold no marked words.
    """
    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, tuple[str, ...]] = {}
        for batch in batches:
            if len(known) > 500_000:
                known.clear()
            yield pd.Series([model.score(t, known) for t in batch], dtype="float64")

    return of(text)


def without_toxic(documents: DataFrame, labels: DataFrame, reject: float = REJECT_SEVERITY) -> DataFrame:
    """The documents whose expected severity is below ``reject``, with their columns as they are."""
    return documents.where(severity(F.col("text"), fit_severity(documents, labels)) < reject)
