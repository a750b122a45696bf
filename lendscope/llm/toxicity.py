"""Toxicity scores: boosted trees over a few dense features of the whole text, calibrated.

The lexicon is learned: words, and beginnings of words, that labelled toxic texts use far more
often than clean ones. Features are the density of such terms, how close they stand to a second
person, and the shares of capitals, punctuation and obfuscated words. Gradient-boosted trees turn
them into a raw score and isotonic regression on rows the trees have not seen into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.tables import binaries, forget_others, map_batches, run_folder, share_package, stored

TRAINING_ROWS = 10_000  # labelled documents, at most, that the model is fitted on
LEXICON_TERMS = 5_000  # strongest terms, at most, that the lexicon keeps
THRESHOLD = 0.3
STEMS = (4, 5, 6)
NEAR = 5  # words
#: Second person in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti usted ustedes".split()
)
PUNCTUATION = rb"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Digits and signs that stand for letters.
LOOKALIKES = str.maketrans("013457@$", "oieastas")
WORD_BREAKS = bytes.maketrans(CAPITALS + b"!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~", CAPITALS.lower() + b" " * 30)
DISGUISED = re.compile(rb"[A-Za-z][0134@$*]+[A-Za-z]")
FEATURES = ["strong_density", "strong_count", "weak_density", "near_you", "capitals", "punctuation", "exclamation", "disguised"]


def words_of(text: bytes) -> list[str]:
    return text.translate(WORD_BREAKS).decode().split()


def terms_of(word: str) -> set[str]:
    """A word and its beginnings (marked with a dash), also as read without look-alike characters."""
    plain = word if word.isalpha() else word.translate(LOOKALIKES)
    return {form for w in {word, plain} for form in (w, *(f"{w[:n]}-" for n in STEMS if len(w) >= n))}


class TermWeights(dict):
    """Word to 0 (not in the lexicon), 1 (weak term) or 2 (strong term)."""

    def __init__(self, lexicon: dict[str, int]) -> None:
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = max(self.lexicon.get(t, 0) for t in terms_of(word))
        return value


def features_of(text: bytes, weights: TermWeights) -> list[float]:
    words = words_of(text)
    found = np.fromiter(map(weights.__getitem__, words), np.int8, len(words))
    strong = np.flatnonzero(found == 2)
    beside = sum(not SECOND_PERSON.isdisjoint(words[max(0, k - NEAR) : k + NEAR + 1]) for k in strong.tolist())
    size, count = max(len(text), 1), max(len(words), 1)
    return [
        len(strong) / count, float(len(strong)), float(np.count_nonzero(found == 1)) / count, beside / count,
        (len(text) - len(text.translate(None, CAPITALS))) / size,
        (len(text) - len(text.translate(None, PUNCTUATION))) / size,
        text.count(b"!") / size, len(DISGUISED.findall(text)) / count,
    ]


def _term_counts(sample: DataFrame) -> DataFrame:
    """Number of toxic and clean documents with each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                counts[label].update({t for w in set(words_of(text)) for t in terms_of(w)})
        terms = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_pydict(
            {"term": pa.array(terms, pa.string()), "clean": pa.array([counts[0][t] for t in terms], pa.int64()),
             "toxic": pa.array([counts[1][t] for t in terms], pa.int64())}
        )

    partial = map_batches(sample.select("label", "text"), count, "term string, clean long, toxic long")
    return partial.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def learned_lexicon(sample: DataFrame, n_clean: int, n_toxic: int) -> dict[str, int]:
    """Terms that toxic texts hold at least ten times as often; strong ones beyond chance.

    The evidence is the log-likelihood ratio against equal use. With as many terms as a language
    has, chance alone reaches about 25; below that a term counts as weak.
    """
    total = n_clean + n_toxic
    toxic, clean = F.col("toxic"), F.col("clean")
    expected_toxic = (toxic + clean) * n_toxic / total
    expected_clean = (toxic + clean) * n_clean / total
    evidence = 2 * (toxic * F.log(toxic / expected_toxic) + F.when(clean > 0, clean * F.log(clean / expected_clean)).otherwise(0))
    often = toxic / n_toxic >= 10 * (clean + 0.1) / n_clean
    ranked = _term_counts(sample).where((toxic >= 3) & often).select("term", evidence.alias("evidence"))
    best = ranked.orderBy(F.desc("evidence"), "term").limit(LEXICON_TERMS).collect()
    return {r.term: 2 if r.evidence >= 25 else 1 for r in best}


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, int]
    trees: GBTClassificationModel | None  # None if the labels held a single class, or none
    calibration: IsotonicRegressionModel | None
    constant: float = 0.0

    def scored(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``row`` (every column of ``docs``) and ``score``: the probability that the text is toxic."""
        rows = docs.select(F.struct("*").alias("row"))
        if self.trees is None:
            return rows.withColumn("score", F.lit(self.constant))
        raw = self._raw(rows.withColumn("features", self._features(F.col("row")[text_col])))
        score = F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0))
        return self.calibration.transform(raw).select("row", score.alias("score"))

    def _features(self, text: Column) -> Column:
        return _feature_vector(self.lexicon, text)

    def _raw(self, rows: DataFrame) -> DataFrame:
        return self.trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])


def _feature_vector(lexicon: dict[str, int], text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forget_others()
        weights = TermWeights(lexicon)
        for texts in batches:
            found = [features_of(t, weights) for t in binaries(texts)]
            yield pa.array(found, pa.list_(pa.float64()))

    return array_to_vector(features(text))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Fit on at most ``TRAINING_ROWS`` labelled documents, chosen by a hash of their id.

    Null texts count as empty; rows with a null id or label are not learned from. If the labels
    are all alike, every text gets their value as its score; without labels, 0.
    """
    share_package(docs.sparkSession)
    folder = run_folder(docs.sparkSession, "toxicity")
    chosen = (
        labels.select(F.col(id_col).alias("chosen"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
        .dropDuplicates(["chosen"]).orderBy(F.xxhash64("chosen"), "chosen").limit(TRAINING_ROWS)
    )
    texts = docs.select(F.col(id_col).alias("chosen"), F.coalesce(text_col, F.lit("")).alias("text"))
    sample = stored(texts.join(F.broadcast(chosen), "chosen"), f"{folder}/sample")
    part = F.pmod(F.xxhash64("chosen", F.lit("part")), F.lit(4))
    trees_rows = sample.where(part != 0)
    counts = {(r.part, r.label): r["count"] for r in sample.groupBy((part != 0).alias("part"), "label").count().collect()}
    if len(counts) < 4:
        known = sum(counts.values())
        return ToxicityModel({}, None, None, sum(n for (_, y), n in counts.items() if y) / known if known else 0.0)

    lexicon = learned_lexicon(trees_rows, counts[True, 0], counts[True, 1])
    rows = sample.select("label", (part != 0).alias("for_trees"), _feature_vector(lexicon, F.col("text")).alias("features"))
    rows = rows.select("label", "for_trees", vector_to_array("features").alias("values"))
    rows = stored(rows, f"{folder}/features").withColumn("features", array_to_vector("values"))
    trees = GBTClassifier(labelCol="label", maxIter=10, maxDepth=3, seed=7).fit(rows.where("for_trees"))
    model = ToxicityModel(lexicon, trees, None)
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(model._raw(rows.where("not for_trees")))
    return ToxicityModel(lexicon, trees, calibration)
