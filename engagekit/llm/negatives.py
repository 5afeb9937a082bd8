"""Hard negatives for contrastive training: unlike rows that score nearly as high as a like one.

Scores are inner products. Most rows are ruled out before they are scored: each vector is summarised
by the mean and the deviation of its segments. For segments of m components the part of the score is
m (mean mean' +- deviation deviation') at most and at least, by Cauchy-Schwarz. Rows whose bounds miss
the range searched, or the best rows found so far, are gone; the others are looked at in finer
segments (``LEVELS``), and what is left is scored exactly.

Queries meet all rows in blocks: Spark deals both over a grid, each task holds at most about
``QUERIES`` times ``ROWS`` of them, and returns the few best rows per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.llm.components import settled

#: Segments per vector, coarse to fine.
LEVELS = (1, 8, 32)
QUERIES, ROWS = 4096, 16384
#: Rows that are bounded together; the best rows of one lot narrow the search in the next.
LOT = 2048


def segments(vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of ``count`` segments, each times the root of the segment's length."""
    width = -(-vectors.shape[1] // count)
    padded = np.pad(vectors, ((0, 0), (0, width * count - vectors.shape[1])))
    parts = padded.reshape(len(vectors), count, width)
    return parts.mean(axis=2) * width ** .5, parts.std(axis=2) * width ** .5


def best_rows(queries: dict[str, np.ndarray], rows: dict[str, np.ndarray], same_label: bool, k: int) -> list[tuple]:
    """``(query number, row id, score)`` of each query's ``k`` best rows.

    Rows need the query's label, or another one, another id, and 100 times their score between the
    query's ``low`` and ``high``. Higher scores come first, then smaller ids.
    """
    count = len(queries["id"])
    best = [np.empty((0, 2)) for _ in range(count)]
    least = np.full(count, -np.inf)  # a row scoring less can't be among the best
    levels = [segments(queries["vector"], level) for level in LEVELS]
    for start in range(0, len(rows["id"]), LOT):
        lot = {name: values[start:start + LOT] for name, values in rows.items()}
        open_ = (queries["label"][:, None] == lot["label"]) == same_label
        open_ &= queries["id"][:, None] != lot["id"]
        for level, (means, spreads) in zip(LEVELS, levels):
            some = np.flatnonzero(open_.any(axis=0))
            own_means, own_spreads = segments(lot["vector"][some], level)
            middle, reach = means @ own_means.T, spreads @ own_spreads.T + .5  # scores are whole numbers
            open_[:, some] &= ((middle + reach >= np.maximum(least, queries["low"] / 100)[:, None])
                               & (middle - reach <= queries["high"][:, None] / 100))
        for n in np.flatnonzero(open_.any(axis=1)):
            left = np.flatnonzero(open_[n])
            scores = lot["vector"][left] @ queries["vector"][n]
            fits = (100 * scores >= queries["low"][n]) & (100 * scores <= queries["high"][n]) & (scores >= least[n])
            if fits.any():
                # Ids as numbers of their own order: they may be larger than a double holds exactly.
                found = np.concatenate([best[n], np.stack([scores[fits], start + left[fits]], axis=1)])
                order = np.lexsort((rows["id"][found[:, 1].astype(int)], -found[:, 0]))
                best[n] = found[order[:k]]
                if len(best[n]) == k:
                    least[n] = best[n][-1, 0]
    return [(n, rows["id"][int(row)], int(score)) for n, found in enumerate(best) for score, row in found]


def _columns(table: pa.Table, width: int) -> dict[str, np.ndarray]:
    """Columns as arrays; vectors shorter than ``width`` end in zeros."""
    lists = table.column("vector").combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    vectors = np.zeros((table.num_rows, width))
    vectors[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return {"vector": vectors, **{name: table.column(name).to_numpy() for name in table.column_names if name != "vector"}}


def search(queries: DataFrame, rows: DataFrame, *, same_label: bool, k: int) -> DataFrame:
    """``(query, id, other_id, score, rank)``: the ``k`` best rows of every query, from all rows.

    ``queries`` has ``query, id, label, vector, low, high``, ``rows`` has ``id, label, vector``.
    """
    widest, row_count = rows.agg(F.max(F.size("vector")), F.count("*")).first()
    query_blocks, row_blocks = -(-queries.count() // QUERIES) or 1, -(-row_count // ROWS) or 1

    def matched(some: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if some.num_rows and others.num_rows:
            some, others = _columns(some, widest or 0), _columns(others, widest or 0)
            found = [(some["query"][n], some["id"][n], other, score)
                     for n, other, score in best_rows(some, others, same_label, k)]
        return pa.table([pa.array(column, pa.int64()) for column in zip(*found)] or [pa.array([], pa.int64())] * 4,
                        ["query", "id", "other_id", "score"])

    block = lambda name, blocks: F.pmod(F.xxhash64(name), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    left = (queries.select("query", "id", "label", "vector", "low", "high", block("query", query_blocks).alias("_q"))
            .withColumn("_r", every(row_blocks)).groupBy("_q", "_r"))
    own = [F.col(name).alias(name) for name in ("id", "label", "vector")]  # the queries may come from these rows
    right = (rows.select(*own, block("id", row_blocks).alias("_r"))
             .withColumn("_q", every(query_blocks)).groupBy("_q", "_r"))
    found = left.cogroup(right).applyInArrow(matched, "query long, id long, other_id long, score long")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "other_id")  # k rows per block of rows
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def scaled_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", scale: int = 256) -> DataFrame:
    """``(id, label, vector)`` with components ``floor(scale x)`` of the rows that take part.

    Rows without an id, a label or a vector, and those with a null or non-finite component, don't. Of
    rows sharing an id the one with the least label and vector does.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    fit = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite)
    rows = fit.select(F.col(id_col).cast("long").alias("id"), F.struct(
        F.col(label_col).cast("long").alias("label"), whole.alias("vector")).alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def mine_negatives(vectors: DataFrame, anchors: Column, *, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, **columns) -> DataFrame:
    """For each anchor and each of its best ``positives`` the best ``negatives`` that score near the positive.

    ``anchors`` is a condition on ``id``. Positives share the anchor's label, negatives don't and
    score ``low`` to ``high`` percent of the positive. ``columns`` are those of ``scaled_vectors``. Scores are
    exact up to 2**53; shorter vectors count as ending in zeros.
    """
    rows = settled(scaled_vectors(vectors, **columns))
    chosen = rows.where(anchors)
    free = chosen.select(F.col("id").alias("query"), "*", F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    liked = settled(search(free, rows, same_label=True, k=positives)
                    .select("id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"),
                            F.monotonically_increasing_id().alias("query")))
    score = F.col("positive_score").cast("double")
    near = liked.join(chosen, "id").select("query", "id", "label", "vector", (score * low).alias("low"), (score * high).alias("high"))
    found = search(near, rows, same_label=False, k=negatives)
    return found.drop("id").join(liked, "query").select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("other_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
