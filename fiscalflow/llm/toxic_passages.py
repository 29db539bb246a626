"""Toxicity scores from the passages of a text.

Every word has a weight: the log-odds of meeting it in toxic rather than in
other texts, with a Dirichlet prior that keeps rare words near zero. A text is
scanned once for its maximal scoring segments, the stretches whose weights sum
up to more than any part or extension of them. How high such a sum must be to
mean something depends on the text's length: by extreme-value theory, chance
segments of ordinary text exceed a score s about K n exp(-lambda s) times in n
words. The segments that chance does not explain make up the score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalflow.llm.frames import map_rows, utf8

#: Letters, digits and all non-ASCII characters, in lower-cased UTF-8.
WORD = re.compile(rb"[a-z0-9\x80-\xff]+")


def held_out(doc_id: Column) -> Column:
    """Every fifth document, by a checksum of its id, is kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def segments(weights: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, score)`` in linear time.

    Open segments are kept with the running sums before and after them. A new
    positive weight joins the nearest earlier segment that starts from a lower
    sum, if the total since then has reached a new height."""
    open_: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for i, w in enumerate(weights):
        if w <= 0:
            total += w
            continue
        start, left = i, total
        total += w
        right, at = total, len(open_) - 1
        while True:
            while at >= 0 and open_[at][2] >= left:
                at = open_[at][4]
            if at < 0 or open_[at][3] >= right:
                break
            start, left = open_[at][0], open_[at][2]
            del open_[at:]
            at = len(open_) - 1
        open_.append((start, i + 1, left, right, at))
    return [(s, e, r - l) for s, e, l, r, _ in open_]


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` holds the words that differ between the classes; all others
    weigh ``other``. ``rate`` and ``scale`` are the lambda and K of chance
    segments; ``slope`` and ``middle`` turn evidence into a probability."""

    weights: dict[bytes, float]
    other: float
    rate: float
    scale: float
    slope: float = 1.0
    middle: float = 0.0

    def passages(self, text: bytes) -> list[tuple[int, int, float]]:
        """Significant passages as word positions and evidence, which is how
        far the score lies above what chance would reach once in this text."""
        words = WORD.findall(text.decode("utf-8", "replace").lower().encode())
        weights = self.weights
        marks = [(i, weights[w]) for i, w in enumerate(words) if w in weights]
        # Between two listed words every word weighs the same, so each gap is one step.
        steps, places, last = [], [], -1
        for i, w in marks:
            if i - last > 1:
                steps.append(self.other * (i - last - 1))
                places.append(last + 1)
            steps.append(w)
            places.append(i)
            last = i
        chance = math.log(max(self.scale * max(len(words), 1), 1.0))
        found = [(places[s], places[e - 1] + 1, self.rate * score - chance) for s, e, score in segments(steps)]
        return [x for x in found if x[2] > 0]

    def high_segments(self, text: bytes, height: float) -> tuple[int, int]:
        """How many segments score ``height`` or more, and the number of words."""
        plain = replace(self, scale=0.0)
        return sum(x[2] >= height for x in plain.passages(text)), len(WORD.findall(text.lower()))

    def evidence(self, text: bytes) -> float:
        return sum(x[2] for x in self.passages(text))

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * (evidence - self.middle)))))


def chance_rate(weights: np.ndarray, share: np.ndarray) -> float:
    """The positive root of sum(share * exp(rate * weight)) = 1."""
    low, high = 0.0, 1.0
    value = lambda rate: float(share @ np.exp(np.minimum(rate * weights, 600)))
    while value(high) < 1 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if value(middle) < 1 else (low, middle)
    return (low + high) / 2


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 40_000, prior: float = 20.0, min_z: float = 2.5) -> ToxicityModel:
    """Learn the weights from labelled documents that are not held out.

    At most ``max_labelled`` of them are used, drawn by a hash of their ids.
    The prior spreads ``prior`` counts per thousand words over the vocabulary
    as all these texts use it. Words whose log-odds lie within ``min_z``
    standard errors of zero share one small negative weight. Without any toxic
    or any other example every text scores below one half."""
    sample = (
        labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
        .select("doc_id", (F.col("toxic") == 1).alias("is_toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    # Broadcast: max_labelled ids at most.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    # Equal lines of copied texts count once, or their rare words would look toxic.
    lines = texts.select("is_toxic", F.explode(F.split("text", "\n")).alias("line")).distinct()
    words = lines.select("is_toxic", F.explode(F.expr("regexp_extract_all(lower(line), '[a-z0-9\\\\x{80}-\\\\x{10ffff}]+', 0)")).alias("word"))
    counts = words.groupBy("word").agg(F.sum(F.col("is_toxic").cast("double")).alias("toxic"), F.count("*").cast("double").alias("uses"))
    total = counts.agg(F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses")).first()
    if not total["toxic"] or total["toxic"] == total["uses"]:
        return ToxicityModel({}, -1.0, 1.0, 1.0, 1.0, 1.0)
    n_toxic, n_other = total["toxic"], total["uses"] - total["toxic"]
    mass = prior * total["uses"] / 1000
    a = F.col("uses") * (mass / total["uses"])
    toxic, other = F.col("toxic") + a, F.col("uses") - F.col("toxic") + a
    odds = F.log(toxic / (n_toxic + mass - toxic)) - F.log(other / (n_other + mass - other))
    strong = (
        counts.select("word", "uses", (F.col("uses") - F.col("toxic")).alias("others"), odds.alias("odds"), (odds / F.sqrt(1 / toxic + 1 / other)).alias("z"))
        .where((F.abs("z") > min_z) & (F.col("uses") >= 5)).collect()
    )
    positive = {r["word"].encode(): r["odds"] for r in strong if r["odds"] > 0}
    negative = {r["word"].encode(): max(r["odds"], -1.0) for r in strong if r["odds"] < 0}
    gap = -0.02
    weights = positive | negative
    uses = np.array([r["others"] for r in strong] + [0.0])
    values = np.array([weights[r["word"].encode()] for r in strong] + [gap])
    uses[-1] = max(n_other - uses.sum(), 1.0)
    share = uses / uses.sum()
    if share @ values >= 0:  # ordinary text must lose score on average
        gap -= float(share @ values) + 0.02
        values[-1] = gap
    model = ToxicityModel(weights, gap, chance_rate(values, share), 0.1)
    return calibrated(replace(model, scale=chance_scale(model, texts.where("NOT is_toxic"))), texts)


def chance_scale(model: ToxicityModel, texts: DataFrame, height: float = 3.0) -> float:
    """The K of chance segments, from how many of ordinary ``texts`` reach a
    score of ``height``: in n words, K n exp(-height) are expected to."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def make():
        def apply(batch):
            high, words = zip(*(shared.value.high_segments(t, height) for t in utf8(batch["text"])))
            return {"high": [sum(high)], "words": [sum(words)]}

        return apply

    found = map_rows(texts.select("text"), make, "high long, words long").agg(F.sum("high").alias("high"), F.sum("words").alias("words")).first()
    return (found["high"] + 1) * math.exp(height) / (found["words"] or 1)


def calibrated(model: ToxicityModel, texts: DataFrame) -> ToxicityModel:
    """Fit the probability curve, a logistic one, to the evidence in the
    training texts. The rarer class weighs more, though not as much as the other
    in all: missing it and calling others by its name are both errors."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def make():
        return lambda batch: {"evidence": [round(shared.value.evidence(t), 1) for t in utf8(batch["text"])], "is_toxic": batch["is_toxic"]}

    rows = (
        map_rows(texts.select("text", "is_toxic"), make, "evidence double, is_toxic boolean")
        .groupBy("evidence", "is_toxic").agg(F.count("*").alias("n")).collect()
    )
    evidence, toxic, n = (np.array([float(r[c]) for r in rows]) for c in ("evidence", "is_toxic", "n"))
    weight = n / np.sqrt(np.where(toxic, n @ toxic, n @ (1 - toxic)))
    weight /= weight.sum()
    inputs = np.stack([np.minimum(evidence, 30), np.ones(len(rows))], axis=1)
    line = np.zeros(2)
    for _ in range(50):  # Newton's method; the small penalty keeps the slope finite if the classes lie apart
        p = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        pull = inputs.T @ (weight * (toxic - p)) - 0.001 * line
        bend = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + 0.001 * np.eye(2)
        line += np.clip(np.linalg.solve(bend, pull), -2, 2)
    slope = max(float(line[0]), 1e-6)
    return replace(model, slope=slope, middle=-float(line[1]) / slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted, passages`` of every whole text. ``passages``
    are the significant ones, as first word, word after the last, and evidence.
    A null or empty text has none and gets the score of a text without
    evidence. Repeated rows are scored each; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def apply(batch):
            found = [shared.value.passages(t) for t in utf8(batch["text"])]
            scores = [shared.value.probability(sum(x[2] for x in p)) for p in found]
            return {
                "doc_id": batch["doc_id"], "score": scores, "predicted": [int(s >= 0.5) for s in scores],
                "passages": [[{"from": a, "to": b, "evidence": e} for a, b, e in p] for p in found],
            }

        return apply

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(
        docs.select("doc_id", "text"), make,
        f"doc_id {kind}, score double, predicted int, passages array<struct<`from`: long, `to`: long, evidence: double>>",
    )


def without_toxic_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with all its columns, less the documents that are predicted to
    be toxic. Null and empty texts stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.probability(shared.value.evidence(t)) < 0.5 for t in utf8(batch["text"])], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
