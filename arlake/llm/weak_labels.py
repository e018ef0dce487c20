"""Quality and toxicity scores learned from weak labels.

Several rough labellers vote on a bounded sample of documents: rules on
repetition and symbols, and word lists that each come from another fold of a
few labelled documents. Expectation-maximisation estimates how often each
labeller is right without knowing the truth, which turns the votes into a
probability for each document. Those probabilities train a linear model on
hashed features, and the model scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from arlake.llm.repetition import _measure
from arlake.llm.words import ALPHANUMERIC, Bytes, hash_spans, mix, slices

#: Labelled documents that a model is learned from, at most about; chosen by a hash of their ids.
SAMPLE_DOCS = 10_000
FOLDS = 3
#: Bytes at the start of a word that make a feature, beside the whole word.
STEM_BYTES = 5
_BUCKETS = np.uint64(1 << 24)
#: A feature counts if so many sampled documents have it.
_LEAST_DOCS = 5
#: Standard deviations by which a feature's documents must differ from the rest.
_DEVIATIONS = 4.0
TARGETS = ("junk", "toxic")


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, bucket) features: words, stems, and the size classes of repetition and symbols."""
    raw = Bytes.of(texts, fold_case=True)
    words = raw.spans(ALPHANUMERIC)
    text = words.text.astype(np.uint64)
    m = _measure(texts)
    shapes = [_share(m, "repeat_chars_3", "word_chars"), _share(m, "dup_line_chars", "word_chars"), _share(m, "n_symbols", "n_words")]
    every = np.arange(len(texts), dtype=np.uint64)
    keys = [hash_spans(raw.data, words.start, words.end), hash_spans(raw.data, words.start, np.minimum(words.end, words.start + STEM_BYTES)) + np.uint64(1)]
    keys += [mix(np.ceil(8 * np.minimum(share, 1)).astype(np.uint64) + np.uint64(100 * (i + 1))) for i, share in enumerate(shapes)]
    owner = np.concatenate([text, text, *([every] * len(shapes))])
    pairs = np.unique(owner << np.uint64(32) | np.concatenate(keys) % _BUCKETS)
    return (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int32)


def _share(measures: pa.StructArray, part: str, whole: str) -> np.ndarray:
    return measures.field(part).to_numpy() / np.maximum(measures.field(whole).to_numpy(), 1)


def _rules(texts: pa.Array) -> np.ndarray:
    """Votes on junk by four overlapping rules, one row for each text."""
    m = _measure(texts)
    repeated, symbols = _share(m, "repeat_chars_3", "word_chars"), _share(m, "n_symbols", "n_words")
    return np.column_stack([repeated > 0.4, _share(m, "n_repeat_words", "n_words") > 0.3, symbols > 0.1, (symbols > 0.3) | (repeated > 0.6)])


def estimate_accuracies(votes: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Posterior of each row and, for each labeller, its rates of yes among true and false rows.

    ``votes`` holds 1 (yes), 0 (no) or -1 (abstains). The classes start from
    the share of yes votes; a prior keeps the rates off 0 and 1.
    """
    yes, no = votes == 1, votes == 0
    posterior = np.clip(yes.sum(axis=1) / np.maximum((votes >= 0).sum(axis=1), 1), 0.01, 0.99)
    rates = np.zeros((2, votes.shape[1]))
    for _ in range(rounds):
        for side, weight in enumerate((1 - posterior, posterior)):
            rates[side] = (weight @ yes + (0.1, 1.0)[side]) / (weight @ (yes | no) + (10.0, 2.0)[side])
        prior = np.clip(posterior.mean(), 1e-3, 0.5)
        log_odds = np.log(prior / (1 - prior)) + yes @ np.log(rates[1] / rates[0]) + no @ np.log((1 - rates[1]) / (1 - rates[0]))
        posterior = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return posterior, rates


def _fit_linear(doc: np.ndarray, feature: np.ndarray, n_features: int, target: np.ndarray, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient steps scaled to each feature (Adagrad) on the features that tell the classes apart.

    A feature takes part if its documents' targets lie further from the mean
    than chance explains; all others keep the weight 0.
    """
    uses, hits, mean = np.bincount(feature, minlength=n_features), np.bincount(feature, target[doc], n_features), np.clip(target.mean(), 1e-6, 1 - 1e-6)
    telling = np.abs(hits - uses * mean) > _DEVIATIONS * np.sqrt(uses * mean * (1 - mean)) + 1
    doc, chosen = doc[telling[feature]], (np.cumsum(telling) - 1)[feature[telling[feature]]]
    n = int(telling.sum())
    weights, scale, bias, bias_scale = np.zeros(n), np.full(n, 1e-8), 0.0, 1e-8
    for _ in range(rounds):
        total = np.bincount(doc, weights[chosen], len(target)) + bias
        error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - target
        gradient = np.bincount(chosen, error[doc], n) + 0.01 * weights
        scale += gradient ** 2
        bias_scale += error.sum() ** 2
        weights -= 0.5 * gradient / np.sqrt(scale)
        bias -= 0.5 * error.sum() / np.sqrt(bias_scale)
    out = np.zeros(n_features)
    out[telling] = weights
    return out, bias


@dataclass
class WeakLabelModel:
    """Feature buckets in order with a weight for each target, the biases, and the labellers' estimated rates."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    rates: dict[str, np.ndarray]


def learn(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> WeakLabelModel:
    """Learn from at most about ``sample_docs`` labelled documents.

    ``labels`` has doc_id and toxic (0 or 1), which only the word lists use.
    Feature ids of the sample reach the driver, no texts.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample_docs / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("doc_id", F.lit(23)), F.lit(1_000_000)) < share * 1_000_000)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch["text"]):
                text, bucket = _features(part)
                ends = np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch["toxic"].slice(done, len(part)), pa.array(list(_rules(part).astype(np.int8)), pa.list_(pa.int8())),
                    pa.ListArray.from_arrays(ends, bucket)], ["toxic", "rules", "features"])
                done += len(part)

    sample = (docs.select("doc_id", "text").join(known, "doc_id").select("toxic", "text")
              .mapInArrow(describe, "toxic int, rules array<tinyint>, features array<int>").toArrow().combine_chunks())
    if not len(sample):
        return WeakLabelModel(np.zeros(0, np.int32), np.zeros((0, len(TARGETS))), np.full(len(TARGETS), -30.0), {})
    features = sample["features"].combine_chunks()
    doc = np.repeat(np.arange(len(sample)), features.value_lengths().to_numpy())
    bucket, feature, uses = np.unique(features.flatten().to_numpy(), return_inverse=True, return_counts=True)
    common = uses >= _LEAST_DOCS
    doc, feature = doc[common[feature]], (np.cumsum(common) - 1)[feature[common[feature]]]
    bucket = bucket[common]

    votes = {"junk": np.array(sample["rules"].to_pylist(), np.int8),
             "toxic": _word_list_votes(doc, feature, len(bucket), sample["toxic"].to_numpy())}
    fits, rates = [], {}
    for name in TARGETS:
        posterior, rates[name] = estimate_accuracies(votes[name])
        fits.append(_fit_linear(doc, feature, len(bucket), posterior))
    weights = np.column_stack([w for w, _ in fits])
    used = weights.any(axis=1)
    return WeakLabelModel(bucket[used], weights[used], np.array([b for _, b in fits]), rates)


def _word_list_votes(doc: np.ndarray, feature: np.ndarray, n_features: int, toxic: np.ndarray) -> np.ndarray:
    """Votes of one word list for each fold; a list abstains on the fold that it was made from."""
    fold = np.arange(len(toxic)) % FOLDS
    votes = np.full((len(toxic), FOLDS), -1, np.int8)
    for k in range(FOLDS):
        own = fold[doc] == k
        seen = np.bincount(feature[own], minlength=n_features)
        bad = np.bincount(feature[own], toxic[doc[own]], n_features)
        listed = (seen >= _LEAST_DOCS) & (bad >= 0.9 * seen)
        hits = np.bincount(doc, listed[feature], len(toxic))
        votes[fold != k, k] = hits[fold != k] >= 2
    return votes


def score(text: Column, model: WeakLabelModel) -> Column:
    """A struct of the probabilities junk and toxic for each text; NULL and empty texts have those of no words."""
    result = pa.struct([(name, pa.float64()) for name in TARGETS])

    @F.arrow_udf(StructType([StructField(name, DoubleType()) for name in TARGETS]))
    def scored(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], result)]
        for part in slices(texts):
            owner, bucket = _features(part)
            near = np.minimum(np.searchsorted(model.buckets, bucket), max(len(model.buckets) - 1, 0))
            known = model.buckets[near] == bucket if len(model.buckets) else np.zeros(len(bucket), bool)
            totals = [np.bincount(owner[known], model.weights[near[known], i], len(part)) + bias for i, bias in enumerate(model.bias)]
            parts.append(pa.StructArray.from_arrays([pa.array(1 / (1 + np.exp(-np.clip(t, -30, 30)))) for t in totals], list(TARGETS)))
        return pa.concat_arrays(parts)

    return scored.asNondeterministic()(text)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document the two probabilities, the flags junk and toxic (over one half), and kept (neither)."""
    model = learn(docs, labels)
    found = docs.select("doc_id", score(F.col("text"), model).alias("p"))
    junk, toxic = F.col("p.junk") > 0.5, F.col("p.toxic") > 0.5
    return found.select("doc_id", F.col("p.junk").alias("junk_score"), F.col("p.toxic").alias("toxic_score"),
                        junk.alias("junk"), toxic.alias("toxic"), (~junk & ~toxic).alias("kept"))
