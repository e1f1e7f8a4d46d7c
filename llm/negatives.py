"""Mine hard negatives: rows of other labels that score nearly as high against an anchor as its positives.

Scores are inner products of integer vectors. The threshold algorithm finds the best ones: in every
dimension the candidates are sorted, and each anchor reads these lists from the end that its sign
favours, scoring the rows it meets in full. No row that it hasn't met can score more than the sum of
what the lists have come down to, so it stops once this is below all it still looks for.

Anchors meet candidates in blocks. A label's candidates make blocks of their own for the positives, so
anchors are compared only within their label there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from llm.components import stored

#: Candidates and anchors in a block, about.
CANDIDATES_IN_BLOCK, ANCHORS_IN_BLOCK = 16_384, 1_024
#: Entries read from each sorted list at first; each further step reads on to four times as many.
FIRST_READ = 64
#: Vectors with larger components don't take part: their scores might not fit 64 bits.
LARGEST = 1 << 26
ANY_SCORE = (-(1 << 63), (1 << 63) - 1)


def integer_vector(vector: Column, scale: int = 256) -> Column:
    """The floor of `scale` times each component; NULL if the vector or a component is NULL, not finite or out of range."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)) & ~F.isnan(x))
    return F.when(fits, scaled.cast("array<int>"))


class SortedLists:
    """The candidates of a block, sorted in every dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")  # equal scores then come in the order of their ids
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(self.vectors.T, self.lists, axis=1)

    def best(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """(rows, scores) of the k best `wanted` rows with a score within each window, the least ids first among equals."""
        n, used = len(self.ids), np.flatnonzero(anchor)
        favoured = anchor[used] > 0
        seen, scores = np.zeros(n, bool), np.zeros(n, np.int64)
        begin, end = 0, min(n, FIRST_READ)
        while True:
            rows = np.concatenate([
                self.lists[used[favoured], n - end : n - begin].ravel(), self.lists[used[~favoured], begin:end].ravel()
            ])
            fresh = np.zeros(n, bool)
            fresh[rows] = True
            fresh = np.flatnonzero(fresh & ~seen & wanted)
            seen[rows] = True
            scores[fresh] = (self.vectors[fresh] @ anchor).astype(np.int64)
            last = np.where(favoured, self.sorted[used, n - end], self.sorted[used, end - 1])
            threshold = int(last @ anchor[used])
            whole = end == n or not len(used)
            if whole:
                seen[:] = True  # nothing but zeros in common with the anchor: the score is zero
            met, found = np.flatnonzero(seen & wanted), []
            for low, high in windows:
                within = met[(scores[met] >= low) & (scores[met] <= high)]
                if len(within) > k:
                    least = np.partition(scores[within], len(within) - k)[len(within) - k]
                    within = within[scores[within] >= least]
                best = within[np.argsort(-scores[within], kind="stable")[:k]]
                # Unseen rows score at most the threshold, so they can't matter below the window or the k-th score.
                if not whole and threshold >= max(low, scores[best[-1]] if len(best) == k else low):
                    break
                found.append((best, scores[best]))
            else:
                return found
            begin, end = end, min(n, 4 * end)


def _matrix(vectors: pa.Array, width: int, kind: type) -> np.ndarray:
    """Lists of integers as lines of a matrix; what a shorter one lacks is zero."""
    sizes = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), width), kind)
    matrix[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _search(k: int, percent: tuple[int, int] | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From lists of anchors and of candidates to (anchor, place, id, score) of the k best in each window.

        With `percent`, the candidates have other labels, and there is a window for the score at each place of the
        anchor's `scores`. Without, they have the anchor's label, and all scores are one window.
        """
        for batch in batches:
            for anchors, candidates in zip(*batch.columns, strict=True):
                ids, labels, vectors, *scores = anchors.values.flatten()
                known = candidates.values.flatten()
                width = max(int(np.diff(part.offsets.to_numpy()).max()) for part in (vectors, known[2]))
                largest = max(int(np.abs(part.flatten().to_numpy()).max(initial=0)) for part in (vectors, known[2]))
                # Doubles multiply faster and are exact as long as no sum exceeds 53 bits.
                kind = np.float64 if largest**2 * width < 2**53 else np.int64
                lists = SortedLists(known[0].to_numpy(), known[1].to_numpy(zero_copy_only=False), _matrix(known[2], width, kind))
                found = []
                for i, (id, label, line) in enumerate(zip(ids.to_pylist(), labels.to_pylist(), _matrix(vectors, width, kind), strict=True)):
                    if percent:
                        wanted = lists.labels != label
                        windows = [(-(-percent[0] * score // 100), percent[1] * score // 100) for score in scores[0][i].as_py()]
                    else:
                        wanted, windows = (lists.labels == label) & (lists.ids != id), [ANY_SCORE]
                    for place, (rows, best) in enumerate(lists.best(line, wanted, windows, k)):
                        found += [(id, place, *pair) for pair in zip(lists.ids[rows].tolist(), best.tolist(), strict=True)]
                columns = zip(*found, strict=True) if found else ((),) * 4
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names=["anchor", "place", "id", "score"]
                )

    return run


def _best(anchors: DataFrame, candidates: DataFrame, k: int, percent: tuple[int, int] | None = None) -> DataFrame:
    """(anchor, place, id, score, rank) of the k best in each window over all candidates of the anchor's blocks."""

    def listed(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.collect_list(F.struct(*[name for name in rows.columns if name not in keys])).alias("rows"))

    asked = listed(anchors, "block", "part").select("block", F.col("rows").alias("anchors"))
    met = asked.join(listed(candidates, "block"), "block").select("anchors", "rows")
    found = met.mapInArrow(_search(k, percent), "anchor bigint, place int, id bigint, score bigint")
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90)
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where `anchors` holds.

    `vectors` has id and label, and vector, an array of integers; rows with a NULL in any of them take no part. An
    anchor's positives are the other rows of its label with the highest scores. Its negatives for each of them are the
    rows of other labels that score between `percent` of the positive's score, best first. Ties go to the smaller id.
    Of rows with equal ids the one with the least label and vector counts. An anchor without positives or negatives
    gives no rows, and shorter vectors go on with zeros.
    """
    complete = vectors.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").groupBy("id").agg(
        F.min(F.struct("label", "vector", anchors.alias("asks"))).alias("row")
    )
    complete = stored(complete.select("id", "row.*"), "vectors")
    # A label is as many blocks as it needs, and its anchors go to all of them.
    sizes = complete.groupBy("label").agg(F.count("*").alias("rows"), F.count_if("asks").alias("asking"))
    sizes = sizes.select("label", _last(F.col("rows"), CANDIDATES_IN_BLOCK).alias("last"), _last(F.col("asking"), ANCHORS_IN_BLOCK).alias("last_part"))
    sized = complete.join(sizes, "label")
    block = lambda number: F.struct("label", number.alias("number"))
    candidates = sized.select("id", "label", "vector", block(_share("last")).alias("block"))
    asking = sized.where("asks").withColumn("number", F.explode(F.sequence(F.lit(0).cast("bigint"), "last")))
    asking = asking.select("id", "label", "vector", block(F.col("number")).alias("block"), _share("last_part").alias("part"))
    liked = _best(asking, candidates, positives).select("anchor", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), "score")
    liked = stored(liked, "positives")

    total, asks = complete.agg(F.count("*"), F.count_if("asks")).first()
    last, last_part = total // CANDIDATES_IN_BLOCK, asks // ANCHORS_IN_BLOCK
    sized = complete.withColumns({"last": F.lit(last), "last_part": F.lit(last_part)})
    candidates = sized.select("id", "label", "vector", _share("last").alias("block"))
    scores = liked.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("place", "score"))).alias("liked"))
    asking = sized.where("asks").join(scores, "id").select(
        "id", "label", "vector", F.col("liked.score").alias("scores"), _share("last_part").alias("part"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(last).cast("bigint"))).alias("block"),
    )
    found = stored(_best(asking, candidates, negatives, percent), "negatives", instead_of=complete)
    return found.join(liked.withColumnRenamed("score", "positive_score"), ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )


def _last(count: Column, size: int) -> Column:
    """The number of the last block if so many rows are dealt into blocks of about `size`."""
    return F.floor(count / size)


def _share(last: str) -> Column:
    """The block that a row falls into."""
    return F.pmod(F.xxhash64("id"), F.col(last) + 1).cast("bigint")
