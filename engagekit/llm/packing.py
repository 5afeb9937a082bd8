"""Pack documents into training sequences next to lexically similar ones.

Every document becomes its token ids and a closing id. Whole windows of a long document are sequences of
their own. What is left of each document is packed by retrieval: BM25 over the whole document's most
telling terms returns the unused neighbours of a seed, best first, which fill the seed's window; the one that no longer fits is
cut there, and its rest seeds the next window. So windows are full but for the last of each shard.

An index holds a block of bounded size, so similar documents must meet in one. Each of several passes
deals all rests anew, sorted by terms drawn at random but alike for like documents, the telling ones more
often. The first passes join only close neighbours to groups, which then move as one; the last fills the
windows. Passes move terms, not texts, and shards hold equally many rows however frequent a term is. Each
shard fills at least about ``SHARD_WINDOWS`` windows, so the one it leaves open hardly counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.components import settled
from engagekit.llm.tokens import by_bytes, encoder, tokenizer_path

END_ID = 0
#: Groups of rests in one index block, terms kept of each, and terms of a seed that are looked up.
INDEX_ROWS, TERMS, QUERY_TERMS = 2048, 64, 32
#: Share of a seed's own score that a neighbour needs to join its group, by pass.
NEAR = (0.6, 0.4, 0.3)
SHARD_WINDOWS = 100
K1, B = 1.2, 0.75
MIX = np.uint64(0x9E3779B97F4A7C15)

COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
GROUP = pa.schema([("rests", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("terms", pa.binary()),
                   ("weights", pa.binary()), ("low", pa.int64()), ("next", pa.int64())])
GROUP_SQL = "rests array<long>, sizes array<long>, terms binary, weights binary, low long, next long"
PLACE = pa.schema([(name, pa.int64()) for name in ("rest", "skipped", "size", "sequence", "offset")])
PLACE_SQL = "rest long, skipped long, size long, sequence long, offset long"


def counted(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``ids`` in order, and how often each occurs; there is at least one."""
    ids = np.sort(ids)
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    return ids[starts], np.diff(starts, append=len(ids))


def with_signatures(groups: list[tuple], turn: int) -> list[tuple]:
    """Rows of ``GROUP``: each group with two terms drawn by weight, the same ones for like groups, others in each ``turn``."""
    terms = np.frombuffer(b"".join(group[2] for group in groups), np.uint32).astype(np.uint64)
    weights = np.frombuffer(b"".join(group[3] for group in groups), np.float16).astype(float)
    held = np.arange(TERMS) < np.array([len(group[2]) // 4 for group in groups])[:, None]
    hashes = (terms + np.uint64(1 + (turn << 32))) * MIX
    hashes = (hashes ^ (hashes >> np.uint64(31))) * MIX >> np.uint64(11)
    drawn, table, rows, found = np.full(held.shape, np.inf), np.zeros(held.shape, np.int64), np.arange(len(groups)), []
    drawn[held], table[held] = -np.log((hashes + 1.0) / 2.0 ** 53) / weights, terms
    for _ in range(2):
        first = drawn.argmin(axis=1)
        found.append(table[rows, first].tolist())
        drawn[rows, first], table[rows, first] = np.inf, 0
    return [(*group, low, after) for group, low, after in zip(groups, *found)]


def telling(terms: np.ndarray, weights: np.ndarray) -> tuple[bytes, bytes]:
    """The most telling terms, best first, and their weights."""
    if len(weights) > TERMS:  # sort only those that may be among them
        likely = np.flatnonzero(weights >= np.partition(weights, -TERMS)[-TERMS])
        terms, weights = terms[likely], weights[likely]
    best = np.argsort(-weights, kind="stable")[:TERMS]
    best = best[weights[best] > 0]
    return terms[best].astype(np.uint32).tobytes(), weights[best].astype(np.float16).tobytes()


def tokenised(docs: DataFrame, tokenizer: str, window: int, keep_ids: bool) -> DataFrame:
    """Pieces of all documents: whole windows, done, and rests with ``ids`` and a number of their own.

    Rests of documents longer than a window also have ``words``: the whole document's distinct tokens, then
    how often each occurs. A last row of each task counts the documents that hold each token, all tokens as token -1
    and those of rests as token -2.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.uint32(END_ID).tobytes()
        sequence = number = TaskContext.get().partitionId() << 34
        holding, total, left = np.zeros(1 << 16, np.int64), 0, 0
        for batch in batches:
            for part in by_bytes(batch, "text"):
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = encode(text) + end
                    n = len(ids) // 4
                    distinct, times = counted(np.frombuffer(ids, np.uint32))
                    if distinct[-1] >= len(holding):
                        holding = np.pad(holding, (0, int(distinct[-1])))
                    holding[distinct] += 1
                    total, left = total + n, left + n % window
                    for start in range(0, n - window + 1, window):
                        piece = ids[4 * start:4 * (start + window)]
                        rows.append((doc_id, start, window, zlib.crc32(piece), n, sequence,
                                     piece if keep_ids else None, None, None))
                        sequence += 2
                    if start := n % window:
                        words = distinct.tobytes() + times.astype(np.uint32).tobytes() if n > window else None
                        rows.append((doc_id, n - start, start, 0, n, None, ids[-4 * start:], number, words))
                        number += 1
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.binary()),
                     pa.array(columns[7], pa.int64()), pa.array(columns[8], pa.binary()), pa.nulls(len(rows), pa.list_(pa.int64())),
                     pa.nulls(len(rows), pa.list_(pa.int64()))], names)
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [*[pa.nulls(1, pa.int64())] * 6, pa.nulls(1, pa.binary()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()),
             pa.array([[-2, -1, *held.tolist()]], pa.list_(pa.int64())),
             pa.array([[left, total, *holding[held].tolist()]], pa.list_(pa.int64()))], names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "ids", "rest", "words", "token", "held"]
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
                                "ids binary, rest long, words binary, token array<long>, held array<long>")


class IndexBlock:
    """BM25 postings of a block of groups."""

    def __init__(self, block: list[tuple]):
        self.terms = [np.frombuffer(row[2], np.uint32).astype(np.int64) for row in block]
        self.weights = [np.frombuffer(row[3], np.float16).astype(np.float32) for row in block]
        self.own = np.array([w[:QUERY_TERMS].sum() for w in self.weights])
        self.sizes = np.array([sum(row[1]) for row in block])
        token = np.concatenate(self.terms)
        order = np.argsort(token, kind="stable")
        self.bounds = np.append(0, np.cumsum(np.bincount(token)))  # where each token's postings start
        self.weight = np.concatenate(self.weights)[order].astype(float)
        self.row = np.repeat(np.arange(len(block)), [len(t) for t in self.terms])[order]

    def scores(self, seed: np.ndarray) -> np.ndarray:
        """The score of every row for the seed's most telling terms."""
        wanted, last = seed[:QUERY_TERMS], len(self.bounds) - 1
        starts = self.bounds[np.minimum(wanted, last)]
        sizes = self.bounds[np.minimum(wanted + 1, last)] - starts
        found = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(self.row[found], self.weight[found], minlength=len(self.terms))


def join_near(block: list[tuple], window: int, near: float, turn: int) -> list[tuple]:
    """The block's groups, each with its close neighbours until it fills a window."""
    index, out = IndexBlock(block), []
    unused, taken = index.sizes < window, np.zeros(len(block), bool)
    for k, row in enumerate(block):
        if taken[k]:
            continue
        members, size, unused[k] = [k], index.sizes[k], False
        if size < window:
            scores = index.scores(index.terms[k]) * unused
            while size < window and scores[best := int(np.argmax(scores))] >= max(near * index.own[k], 1e-6):
                scores[best], unused[best], taken[best] = 0, False, True
                members.append(best)
                size += index.sizes[best]
        if len(members) == 1:
            out.append(row[:4])
            continue
        terms, place = np.unique(np.concatenate([index.terms[m] for m in members]), return_inverse=True)
        weights = np.bincount(place, np.concatenate([index.weights[m] for m in members])) / len(members)
        out.append(([x for m in members for x in block[m][0]], [x for m in members for x in block[m][1]],
                    *telling(terms, weights)))
    return with_signatures(out, turn)


def fill_windows(blocks: Iterator[list[tuple]], window: int, sequence: int) -> Iterator[list[tuple]]:
    """Places ``(rest, skipped, size, sequence, offset)`` of all rests in full windows."""
    room, seed = window, None
    for block in blocks:
        index, unused, places = IndexBlock(block), np.ones(len(block), bool), []
        scores = None if seed is None else index.scores(seed)
        for _ in block:
            if seed is None:
                k = int(np.argmax(unused))
                seed = index.terms[k]
                scores = index.scores(seed)
            else:
                k = int(np.argmax(np.where(unused, scores, -1.0)))
            unused[k] = False
            for rest, size in zip(*block[k][:2]):
                skipped = 0
                while skipped < size:
                    part = min(room, size - skipped)
                    places.append((rest, skipped, part, sequence, window - room))
                    skipped, room = skipped + part, room - part
                    if not room:
                        room, sequence, seed = window, sequence + 2, None
            if seed is None and room < window:  # what was cut off seeds the next window
                seed = index.terms[k]
                scores = index.scores(seed)
        yield places


def in_blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[list[tuple]]:
    block = []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            block.append(row)
            if len(block) == rows:
                yield block
                block = []
    if block:
        yield block


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, schema.types)], schema.names)


def pack_documents(docs: DataFrame, tokenizer: str, *, window: int = 1024, keep_ids: bool = True) -> DataFrame:
    """Pieces ``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids)``.

    ``start`` counts the document's ids before the piece, ``offset`` the sequence's; ``ids`` are
    little-endian unsigned 32-bit values, null without ``keep_ids``. Each id lies in exactly one piece.
    A null text is a document of one id, the closing one; repeated rows are packed each.
    """
    cut = settled(tokenised(docs, tokenizer, window, keep_ids))
    held = (cut.where("token is not null").select(F.explode(F.arrays_zip("token", "held")).alias("t"))
            .groupBy("t.token").agg(F.sum("t.held").alias("held")).toPandas())  # at most one row per vocabulary entry
    whole = cut.where("sequence_id is not null").select(
        *COLUMNS[:6], F.lit(0).cast("long").alias("offset"), "ids")
    counts = dict(zip(held.token, held.held))
    if not counts.get(END_ID):
        return whole
    documents, mean = counts[END_ID], counts.pop(-1) / counts[END_ID]
    most_shards = counts.pop(-2) // (window * SHARD_WINDOWS)
    frequency = np.zeros(max(counts) + 1)
    frequency[list(counts)] = list(counts.values())
    idf = np.log1p((documents - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)
    idf[frequency < 2] = 0  # found in no other document
    index_rows = INDEX_ROWS

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for rest, size, ids, words in zip(*(column.to_pylist() for column in batch.columns)):
                if words:
                    terms, times = np.frombuffer(words, np.uint32).reshape(2, -1)
                else:
                    terms, times = counted(np.frombuffer(ids, np.uint32))
                norm = K1 * (1 - B + B * times.sum() / mean)
                rows.append(([rest], [size], *telling(terms, idf[terms] * times * (K1 + 1) / (times + norm))))
            yield as_batch(with_signatures(rows, 0), GROUP)

    def joined(near: float, turn: int):
        def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in in_blocks(batches, index_rows):
                yield as_batch(join_near(block, window, near, turn), GROUP)
        return join

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = (TaskContext.get().partitionId() << 34) + 1
        for places in fill_windows(in_blocks(batches, index_rows), window, first):
            yield as_batch(places, PLACE)

    shards = max(1, min(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), most_shards))

    def dealt(groups: DataFrame) -> DataFrame:
        order = ["low", "next", F.col("rests")[0]]
        return settled(groups).repartitionByRange(shards, *order).sortWithinPartitions(*order)

    rests = cut.where("rest is not null")
    groups = dealt(rests.select("rest", "length", F.when(F.col("words").isNull(), F.col("ids")), "words").mapInArrow(weigh, GROUP_SQL))
    for turn, near in enumerate(NEAR, 1):
        groups = dealt(groups.mapInArrow(joined(near, turn), GROUP_SQL))
    places = groups.mapInArrow(fill, PLACE_SQL)
    ids = F.substring("ids", (4 * F.col("skipped") + 1).cast("int"), (4 * F.col("size")).cast("int"))
    packed = rests.select("rest", "doc_id", "start", "doc_tokens", "ids").join(places, "rest").select(
        "doc_id", (F.col("start") + F.col("skipped")).alias("start"), F.col("size").alias("length"),
        F.crc32(ids).alias("ids_crc32"), "doc_tokens", F.col("sequence").alias("sequence_id"), "offset",
        (ids if keep_ids else F.lit(None).cast("binary")).alias("ids"))
    return packed.union(whole)


def documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), keep_ids=False).drop("ids")
