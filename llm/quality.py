"""Reject unfit documents with a linear scorer trained on weak labels.

Overlapping heuristic labellers vote on every document or abstain. Expectation-maximisation over
the counts of all vote patterns estimates how reliable each labeller is, with reviewed labels, where
there are any, as one more labeller of known reliability. The posterior labels of a bounded sample
train a logistic scorer over hashed words, word beginnings, token endings and levels of a few
measures, which scores all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from llm.batches import add_text_columns
from llm.components import discard, stored
from llm.words import ALPHANUMERIC, byte_classes, span_hashes, text_slices, word_spans

#: Common insults.
INSULTS = ("dumb", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid", "worthless")
#: Hashed features of the scorer.
FEATURES = 1 << 18
#: Of these, features that stand for the level of a measure.
LEVELS = 44
#: Documents in the training sample, about.
SAMPLE = 10_000
#: Features of the sample that are added up at a time.
BLOCK = 1 << 17
#: At least this share of the sample has weak labels only.
WEAK_SHARE = 0.2
#: What a weakly labelled document counts in comparison with a reviewed one.
WEAK_IMPORTANCE = 0.2
#: A reviewed label is right this often.
REVIEWED_RELIABILITY = 0.999
#: Labellers in the order of their votes; the last one is the reviewed label.
LABELLERS = ("shouting", "symbols", "exclamations", "repetition", "length", "insults", "reviewed")
FIT, UNFIT, ABSTAIN = 0, 1, 2

_TOKENS = byte_classes(b" \t\r\n\v\f", fold_case=False)


def _marks(characters: str) -> np.ndarray:
    marks = np.zeros(256, bool)
    marks[list(characters.encode())] = True
    return marks


_UPPER = _marks("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTERS = _UPPER | _marks("abcdefghijklmnopqrstuvwxyz")
_SYMBOLS = _marks("#$%&*+<=>@\\^_`{|}~")
_EXCLAMATION = _marks("!")


def _insult_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(INSULTS).encode(), np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]), ALPHANUMERIC)
    return span_hashes(data, starts, ends, ALPHANUMERIC)


def measures(data: np.ndarray, rows: np.ndarray, owner: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Shares of each text: capitals of letters, symbols and exclamation marks of bytes, words said twice running."""

    def count(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks[data])])
        return sums[rows[1:]] - sums[rows[:-1]]

    size = np.maximum(np.diff(rows), 1)
    twice = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])], minlength=len(rows) - 1)
    return np.stack([
        count(_UPPER) / np.maximum(count(_LETTERS), 1), count(_SYMBOLS) / size, count(_EXCLAMATION) / size,
        twice / np.maximum(np.bincount(owner, minlength=len(rows) - 1), 1),
    ])


def _vote(measure: np.ndarray, fit_below: float, unfit_above: float) -> np.ndarray:
    return np.select([measure < fit_below, measure > unfit_above], [FIT, UNFIT], ABSTAIN)


def heuristic_votes(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The votes of the heuristic labellers on each text of a slice, as digits of a number in base 3."""
    starts, ends, owner = word_spans(data, rows, ALPHANUMERIC)
    words = span_hashes(data, starts, ends, ALPHANUMERIC)
    capitals, symbols, exclamations, repeats = measures(data, rows, owner, words)
    insulted = np.zeros(len(rows) - 1, bool)
    insulted[owner[np.isin(words, _insult_hashes())]] = True
    votes = [
        _vote(capitals, 0.2, 0.5),
        _vote(symbols, 0.005, 0.05),
        _vote(exclamations, 0.005, 0.05),
        _vote(repeats, 0.05, 0.3),
        np.where(np.bincount(owner, minlength=len(rows) - 1) < 3, UNFIT, ABSTAIN),
        np.where(insulted, UNFIT, ABSTAIN),
    ]
    return sum(vote * 3**i for i, vote in enumerate(votes))


def _voter() -> Callable[[pa.Array], list[pa.Array]]:
    return lambda texts: [
        pa.array(np.concatenate([heuristic_votes(data, rows) for _, data, rows in text_slices(texts)]), pa.int32())
    ]


def posterior_unfit(counts: dict[int, int], rounds: int = 50) -> dict[int, float]:
    """The probability of being unfit for each vote pattern, by expectation-maximisation.

    `counts` has the number of documents of each pattern. Classes are told apart by the first
    guess: a document is unfit if any labeller says so.
    """
    patterns = np.array([[code // 3**i % 3 for i in range(len(LABELLERS))] for code in counts])
    weight = np.array(list(counts.values()), float)
    unfit = np.where((patterns == UNFIT).any(axis=1), 0.9, 0.1)
    reviewed = patterns[:, -1]
    known = np.array([1 - REVIEWED_RELIABILITY, REVIEWED_RELIABILITY])
    for _ in range(rounds):
        logs = []
        for share in (1 - unfit, unfit):
            mass = weight * share
            log = np.log((mass.sum() + 1) / (weight.sum() + 2)) * np.ones(len(weight))
            for votes in patterns.T[:-1]:
                seen = np.bincount(votes, mass, 3) + 1
                log += np.log(seen / seen.sum())[votes]
            logs.append(log)
        for kind in (FIT, UNFIT):
            logs[kind] += np.where(reviewed == ABSTAIN, 0, np.log(known[(reviewed == kind).astype(int)]))
        unfit = 1 / (1 + np.exp(np.clip(logs[FIT] - logs[UNFIT], -50, 50)))
    return dict(zip(counts, unfit.tolist(), strict=True))


def text_features(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of the distinct features of each text, in order; the first LEVELS are measures."""
    starts, ends, owner = word_spans(data, rows, ALPHANUMERIC)
    words = span_hashes(data, starts, ends, ALPHANUMERIC)
    levels = np.ceil(10 * np.sqrt(measures(data, rows, owner, words))).astype(np.int64)
    beginnings = span_hashes(data, starts, np.minimum(ends, starts + 5), ALPHANUMERIC) + np.uint64(1)
    token_starts, token_ends, token_owner = word_spans(data, rows, _TOKENS)
    endings = span_hashes(data, np.maximum(token_starts, token_ends - 2), token_ends, _TOKENS) + np.uint64(2)
    hashed = np.concatenate([words, beginnings, endings]) % np.uint64(FEATURES - LEVELS)
    keys = np.concatenate([
        *((np.arange(len(rows) - 1) << 18) + 11 * i + level for i, level in enumerate(levels)),
        (np.concatenate([owner, owner, token_owner]) << 18) + hashed.astype(np.int64) + LEVELS,
    ])
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return keys >> 18, keys & (FEATURES - 1)


def _featurizer() -> Callable[[pa.Array], list[pa.Array]]:
    def run(texts: pa.Array) -> list[pa.Array]:
        parts = []
        for _, data, rows in text_slices(texts):
            owner, features = text_features(data, rows)
            ends = np.searchsorted(owner, np.arange(len(rows)))
            parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(features, pa.int32())))
        return [pa.concat_arrays(parts)]

    return run


def _sums(at: np.ndarray, values: np.ndarray, of: np.ndarray, size: int) -> np.ndarray:
    """For each place in `at`, the sum of the `values` that `of` names, in blocks so that memory stays small."""
    sums = np.zeros(size)
    for begin in range(0, len(at), BLOCK):
        block = slice(begin, begin + BLOCK)
        np.add.at(sums, at[block].astype(np.intp), values[of[block]])
    return sums


def train_scorer(
    targets: np.ndarray, rows: np.ndarray, features: np.ndarray, importance: np.ndarray | None = None, rounds: int = 200
) -> np.ndarray:
    """Weights of a logistic regression, the last one for the constant; all zero without any rows.

    `targets` are probabilities, and `importance` says how much each row counts. Hashed features of fewer than
    ten documents stay at zero, so that none is learnt by heart. Others count by how surely their frequencies
    differ between the classes, as the sum of common words that don't tell them apart would otherwise drown the
    telling words of long texts.
    """
    weights, squares = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-2)
    importance = np.ones(len(targets)) if importance is None else importance
    n = importance.sum()
    if not n:
        return weights
    spread = _sums(features, np.ones(len(targets)), rows, FEATURES)
    unfit = _sums(features, targets * importance, rows, FEATURES)
    fit = _sums(features, (1 - targets) * importance, rows, FEATURES)
    seen, total = np.stack([unfit, fit]) + 1, np.array([targets @ importance, (1 - targets) @ importance]) + 2
    ratio = np.abs(np.log(seen[0] / total[0]) - np.log(seen[1] / total[1]))
    scale = np.clip(ratio - 2 * np.sqrt((1 / seen).sum(axis=0)), 0, 1)  # less two standard errors
    scale[:LEVELS] = 1
    used = (spread >= 10) & (scale > 0) | (np.arange(FEATURES) < LEVELS)
    kept = used[features]
    rows, features = rows[kept], features[kept]
    for _ in range(rounds):
        scores = _sums(rows, weights[:-1] * scale, features, len(targets)) + weights[-1]
        error = importance * (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - targets)
        slope = np.append(scale * _sums(features, error, rows, FEATURES), error.sum()) / n
        slope[:-1] += 1e-4 * weights[:-1]
        squares += slope**2
        weights -= 4 * slope / np.sqrt(squares)
    return weights * np.append(scale, 1)


def _trainer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns: target, importance, features. The bounded sample lies in one task."""
    schema = pa.schema([("target", pa.float64()), ("importance", pa.float64()), ("features", pa.list_(pa.int32()))])
    table = pa.Table.from_batches(batches, schema).combine_chunks()
    features = table["features"].combine_chunks()
    rows = np.repeat(np.arange(len(features), dtype=np.int32), features.value_lengths().to_numpy())
    weights = train_scorer(table["target"].to_numpy(), rows, features.flatten().to_numpy(), table["importance"].to_numpy())
    yield pa.RecordBatch.from_arrays([pa.array([weights.tolist()], pa.list_(pa.float64()))], names=["weights"])


def _scorer(weights: np.ndarray) -> Callable[[pa.Array], list[pa.Array]]:
    def run(texts: pa.Array) -> list[pa.Array]:
        scores = []
        for _, data, rows in text_slices(texts):
            owner, features = text_features(data, rows)
            scores.append(np.bincount(owner, weights[features], len(rows) - 1) + weights[-1])
        return [pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(scores), -30, 30))))]

    return run


def is_unfit(quality: str = "quality", toxic: str = "toxic") -> Column:
    """Whether reviewers called a document poor or toxic; NULL if they said neither."""
    return F.when((F.col(quality) == 0) | (F.col(toxic) == 1), True).when(F.coalesce(quality, toxic).isNotNull(), False)


def weak_importance(counts: dict[int, int], posterior: dict[int, float], room: int) -> dict[int, float]:
    """How much a document without a reviewed label counts in training, by its vote pattern.

    Most patterns say little, and their posterior just repeats the overall share of unfit documents. So patterns
    count by how far they are from it. Scaled within the fit and within the unfit ones, their sums keep that
    share and come to `room`.
    """
    weak = {votes: n for votes, n in counts.items() if votes >= ABSTAIN * 3 ** (len(LABELLERS) - 1)}
    total = sum(weak.values())
    share = sum(n * posterior[votes] for votes, n in weak.items()) / max(total, 1)
    far = {votes: posterior[votes] - share for votes in weak}
    result = {}
    for side, part in ((1, share), (-1, 1 - share)):
        distance = {votes: side * gap for votes, gap in far.items() if side * gap > 0}
        mass = sum(weak[votes] * gap for votes, gap in distance.items())
        result |= {votes: min(room, total) * part * gap / mass for votes, gap in distance.items()}
    return result or dict.fromkeys(weak, min(1.0, room / max(total, 1)))


def train(documents: DataFrame, labels: DataFrame | None, text: str, key: str, sample: int) -> np.ndarray:
    """Weights of the scorer. One document in five never enters the sample; see held_out()."""
    voted = add_text_columns(documents.select(F.col(key).alias("id"), F.col(text).alias("text")), "text", "votes int", _voter)
    reviewed = F.lit(ABSTAIN)
    voted = voted.select("id", "votes")  # from here on without the texts
    if labels is not None:
        known = labels.where("unfit IS NOT NULL").groupBy(F.col(key).alias("id")).agg(F.max(F.col("unfit").cast("int")).alias("reviewed"))
        voted = voted.join(known, "id", "left")
        reviewed = F.coalesce("reviewed", reviewed)
    abstained = ABSTAIN * 3 ** (len(LABELLERS) - 1)
    voted = stored(voted.select("id", (F.col("votes") + reviewed * 3 ** (len(LABELLERS) - 1)).alias("votes")), "votes")
    counts = dict(voted.groupBy("votes").count().collect())  # at most 3^7 patterns
    posterior = posterior_unfit(counts) if counts else {}
    covered = 0.8 * sum(count for votes, count in counts.items() if votes < abstained)
    room = max(sample - covered, sample * WEAK_SHARE)
    reviewed_share = min(1.0, (sample - room) / max(covered, 1)) or 1.0
    importance = {votes: reviewed_share for votes in counts if votes < abstained}
    importance |= {votes: WEAK_IMPORTANCE * value for votes, value in weak_importance(counts, posterior, int(room)).items()}
    # A row that counts less than one is drawn that seldom and then counts as one, but for weak labels.
    patterns = [(votes, posterior[votes], min(1.0, value / (1 if votes < abstained else WEAK_IMPORTANCE)), value) for votes, value in importance.items()]
    patterns = documents.sparkSession.createDataFrame(patterns, "votes int, target double, drawn double, counts double")
    chosen = (
        voted.join(F.broadcast(patterns), "votes")
        .where(~held_out(F.col("id")) & (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 20)) < F.col("drawn") * (1 << 20)))
        .select("id", "target", F.when(F.col("votes") < abstained, 1.0).otherwise(F.col("counts") / F.col("drawn")).alias("importance"))
    )
    # About `sample` rows; only they are sent around, and the texts stay where they are.
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    rows = add_text_columns(rows, "text", "features array<int>", _featurizer).select("target", "importance", "features")
    weights = rows.repartition(1).mapInArrow(_trainer, "weights array<double>").first()
    discard(voted)
    return np.array(weights[0]) if weights else np.zeros(FEATURES + 1)


def held_out(key: Column) -> Column:
    """Documents that no scorer is trained on, for measuring it."""
    return F.pmod(F.xxhash64(key), F.lit(5)) == 0


def score_documents(
    documents: DataFrame, labels: DataFrame | None = None, text: str = "text", key: str = "doc_id", sample: int = SAMPLE
) -> DataFrame:
    """Add p_unfit and rejected (more likely unfit than not) to all documents.

    `labels` has `key` and a boolean `unfit`. Documents without any text are rejected. Columns of
    the added names are replaced.
    """
    weights = documents.sparkSession.sparkContext.broadcast(train(documents, labels, text, key, sample))
    scored = add_text_columns(documents.drop("rejected"), text, "p_unfit double", lambda: _scorer(weights.value))
    blank = F.coalesce(F.trim(text), F.lit("")) == ""
    return scored.withColumn("p_unfit", F.when(blank, 1.0).otherwise(F.col("p_unfit"))).withColumn(
        "rejected", F.col("p_unfit") > 0.5
    )
