"""Remove long passages that an earlier document already has, keeping their first copy.

The rule: every byte covered by a string of ``length`` bytes that also starts in a document with a smaller id
is removed. It is decided on suffixes. In suffix order, the nearest suffixes before and after one that belong to
an earlier document give its longest previous factor; where that reaches ``length``, the string repeats.

A suffix array of a whole corpus neither fits a machine nor is needed. Every string of ``length`` bytes has an
anchor, the position in it whose 16 bytes have the smallest hash, and equal strings have equal anchors.

1. Blocks of documents list the hashes of their anchors; those met in a single document are done.
2. For the others, the strings around an anchor are compared: first inside each block, then, what is still
   new there, with those of all blocks. Only these few strings are put in suffix order.
3. Each block cuts what was found from its documents.

Texts are shuffled once, into blocks, and that exchange serves all three steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM = 16
BLOCKS_PER_PARTITION = 4
NO_ID = np.iinfo(np.int64).max
PLACE_BITS = np.uint64(34)
M1, M2, M3 = (np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))
PART_BYTES = 4 << 20


class Block:
    """Documents of one block in a fixed order, their bytes in one array."""

    def __init__(self, table: pa.Table):
        ids = table.column("doc_id").to_pylist()
        texts = table.column("text").cast(pa.large_binary()).to_pylist()
        order = sorted(range(len(ids)), key=lambda k: (ids[k] is None, ids[k] or 0, texts[k]))
        self.ids = [ids[k] for k in order]
        self.rank = np.array([NO_ID if i is None else i for i in self.ids], np.int64)
        self.sizes = np.array([len(texts[k]) for k in order], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join([texts[k] for k in order] + [bytes(128)]), np.uint8)


def anchors(block: Block, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: ``(key, document, first start, number of starts)``.

    Starts count from the beginning of the block. A tie goes to the leftmost position, so the choice
    depends on a string's bytes alone.
    """
    out = []
    first = 0
    while first < len(block.sizes):  # parts of about PART_BYTES, whole documents each
        last = max(first + 1, int(np.searchsorted(block.starts, block.starts[first] + PART_BYTES)))
        begin, end = int(block.starts[first]), int(block.starts[last - 1] + block.sizes[last - 1])
        n, span = end - begin, length - GRAM + 1
        if n >= length:
            raw = block.data[begin:end + 8]
            words = np.ndarray((n,), "<u8", raw, 0, (1,))
            a, b = words[:n - GRAM + 1], words[8:n - GRAM + 9]
            h = (a * M1) ^ ((b ^ (b >> np.uint64(29))) * M2)
            h ^= h >> np.uint64(32)
            h *= M3
            low = (h >> PLACE_BITS << PLACE_BITS) | np.arange(len(h), dtype=np.uint64)
            reach = 1
            while 2 * reach <= span:
                low = np.minimum(low[:-reach], low[reach:])
                reach *= 2
            if reach < span:
                low = np.minimum(low[:reach - span], low[span - reach:])
            place = (low & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
            room = np.zeros(n + 1, np.int32)  # starts whose string stays inside its document
            fits = block.sizes[first:last] >= length
            np.add.at(room, (block.starts[first:last] - begin)[fits], 1)
            np.add.at(room, (block.starts[first:last] + block.sizes[first:last] - begin - length + 1)[fits], -1)
            starts = np.flatnonzero(np.cumsum(room[:len(place)]))
            place = place[starts]
            head = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])) if len(place) else place
            keys = h[place[head]] * M1
            out.append((keys ^ (keys >> np.uint64(31)), starts[head] + begin, np.diff(np.append(head, len(place)))))
        first = last
    if not out:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    keys, starts, counts = map(np.concatenate, zip(*out))
    return keys, np.searchsorted(block.starts, starts, side="right") - 1, starts, counts


def previous_factors(same: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which suffixes, given in suffix order, have a match of full length in an earlier document.

    ``same[i]`` says that suffixes i and i + 1 agree that far. The nearest smaller ranks before and after
    are found by following pointers that already skip suffixes of the same or later documents.
    """
    found = np.zeros(len(rank), bool)
    for turned in (False, True):
        r, joined = (rank[::-1], same[::-1]) if turned else (rank, same)
        to = np.arange(len(r)) - 1
        to[1:][~joined] = -1
        todo = np.flatnonzero(to >= 0)
        while len(todo := todo[(to[todo] >= 0)]) and len(todo := todo[r[to[todo]] >= r[todo]]):
            to[todo] = to[to[todo]]
        found |= (to >= 0)[::-1] if turned else to >= 0
    return found


def repeated_starts(rank: np.ndarray, strings: np.ndarray, counts: np.ndarray, keys: np.ndarray, length: int) -> np.ndarray:
    """Bit k of each row: its k-th string also starts in an earlier document.

    A row holds the bytes around one anchor, ``counts`` strings, padded with zeros. Rows with equal bytes
    need no comparison of their strings: all but those of the first document repeat.
    """
    every = (np.uint64(1) << counts.astype(np.uint64)) - np.uint64(1)
    words = strings.view(np.uint64)
    digest = counts.astype(np.uint64) * M2
    for column in words.T:
        digest = (digest ^ column) * M1
        digest ^= digest >> np.uint64(32)
    order = np.lexsort((rank, digest, keys))
    new = np.ones(len(order), bool)
    if len(order) > 1:
        a, b = order[1:], order[:-1]
        new[1:] = (keys[a] != keys[b]) | (counts[a] != counts[b]) | (words[a] != words[b]).any(1)
    heads = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    lead = order[heads]
    mask = np.zeros(len(heads), np.uint64)
    alone = np.concatenate([[True], keys[lead][1:] != keys[lead][:-1], [True]])
    mixed = np.flatnonzero(~(alone[1:] & alone[:-1]))  # anchors with different surroundings
    cuts = np.concatenate([[True], keys[lead[mixed]][1:] != keys[lead[mixed]][:-1]]) if len(mixed) else np.zeros(0, bool)
    edges, at = np.append(np.flatnonzero(cuts), len(mixed)), 0
    while at < len(edges) - 1:  # whole anchors, about 20,000 rows at a time
        to = max(at + 1, int(np.searchsorted(edges, edges[at] + 20_000, side="right")) - 1)
        rows = mixed[edges[at]:edges[to]]
        n = counts[lead[rows]]
        owner = np.repeat(np.arange(len(rows)), n)
        shift = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        flat = strings[lead[rows]].ravel()
        suffixes = np.ndarray((len(flat) - length + 1,), f"S{length}", flat, 0, (1,))[owner * strings.shape[1] + shift]
        ranks = rank[lead[rows]][owner]
        by_suffix = np.argsort(suffixes, kind="stable")
        ordered = suffixes[by_suffix]
        hit = by_suffix[previous_factors(ordered[1:] == ordered[:-1], ranks[by_suffix])]
        np.bitwise_or.at(mask, rows[owner[hit]], np.uint64(1) << shift[hit].astype(np.uint64))
        at = to
    out = np.empty(len(order), np.uint64)
    out[order] = np.where(rank[order] > rank[lead][group], every[order], mask[group])
    return out


def _column(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def cut_repeats(docs: DataFrame, *, length: int = 50) -> DataFrame:
    """``(doc_id, n_bytes, kept, spans)``: each document's remaining bytes and the ``(start, length)`` removed.

    Texts count as UTF-8 bytes, so a cut may fall inside a character; a null text counts as empty. Matches
    inside one document do not count, nor between rows that share an id; rows without an id come last.
    ``length`` may be from 24 to 79.
    """
    if not 24 <= length <= 79:
        raise ValueError("length must be from 24 to 79 bytes")
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = shards * BLOCKS_PER_PARTITION
    width = -(-(2 * length - GRAM) // 8) * 8
    number = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).cast("int")
    rows = (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .withColumn("block", number))

    def shard_cuts(keys: np.ndarray) -> np.ndarray:
        """Where sorted keys pass from one shard to the next."""
        return np.searchsorted((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32), np.arange(shards + 1))

    def list_keys(table: pa.Table) -> pa.Table:
        block = Block(table)
        keys, document, _, _ = anchors(block, length)
        order = np.lexsort((block.rank[document], keys))
        keys, ranks = keys[order], block.rank[document][order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
        last = np.append(first[1:], len(keys))[:len(first)] - 1
        several, keys = ranks[first] != ranks[last], keys[first]
        cuts = shard_cuts(keys)
        filled = [s for s in range(shards) if cuts[s] < cuts[s + 1]]
        number = table.column("block")[0].as_py()
        raw = keys.view(np.uint8).reshape(-1, 8)[:, 2:]  # 48 bits tell keys apart well enough for a first look
        return pa.table({"shard": pa.array(filled, pa.int32()), "block": pa.array([number] * len(filled), pa.int32()),
                         "keys": pa.array([_column(raw[cuts[s]:cuts[s + 1]]) for s in filled], pa.binary()),
                         "several": pa.array([_column(np.packbits(several[cuts[s]:cuts[s + 1]])) for s in filled], pa.binary())})

    def widened(raw: bytes) -> np.ndarray:
        keys = np.zeros((len(raw) // 6, 8), np.uint8)
        keys[:, 2:] = np.frombuffer(raw, np.uint8).reshape(-1, 6)
        return keys.view(np.uint64).ravel()

    def find_shared(table: pa.Table) -> pa.Table:
        parts = [widened(raw) for raw in table.column("keys").to_pylist()]
        several = [np.unpackbits(np.frombuffer(raw, np.uint8), count=len(keys)).astype(bool)
                   for raw, keys in zip(table.column("several").to_pylist(), parts)]
        ordered = np.sort(np.concatenate(parts + [keys[twice] for keys, twice in zip(parts, several)]))
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        found = []
        for keys in parts:
            at = np.minimum(np.searchsorted(shared, keys), max(len(shared) - 1, 0))
            found.append(_column(keys[shared[at] == keys].view(np.uint8).reshape(-1, 8)[:, 2:]) if len(shared) else b"")
        return pa.table({"block": table.column("block"), "keys": pa.array(found, pa.binary())})

    def compare_inside(texts: pa.Table, shared: pa.Table) -> pa.Table:
        empty = pa.table({name: pa.array([], kind) for name, kind in
                          (("shard", pa.int32()), ("block", pa.int32()), ("n", pa.int64()), ("data", pa.binary()))})
        if not texts.num_rows or not shared.num_rows:
            return empty
        block, wanted = Block(texts), np.sort(np.concatenate([widened(raw) for raw in shared.column("keys").to_pylist()]))
        if not len(wanted):
            return empty
        keys, document, starts, counts = anchors(block, length)
        short = keys >> np.uint64(16) << np.uint64(16)
        chosen = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, short), len(wanted) - 1)] == short)
        keys, document, starts, counts = keys[chosen], document[chosen], starts[chosen], counts[chosen]
        order = np.argsort(keys, kind="stable")
        cuts, number, out = shard_cuts(keys[order]), texts.column("block")[0].as_py(), []
        for shard in range(shards):
            rows = order[cuts[shard]:cuts[shard + 1]]
            if not len(rows):
                continue
            strings = gathered(block, starts[rows], counts[rows])
            mask = repeated_starts(block.rank[document[rows]], strings, counts[rows], keys[rows], length)
            done = mask == (np.uint64(1) << counts[rows].astype(np.uint64)) - np.uint64(1)
            near, left = (starts - block.starts[document]).astype(np.uint32)[rows], rows[~done]
            held = np.arange(width) < (counts[left] + length - 1)[:, None]
            fields = [document[rows].astype(np.uint32), near, counts[rows].astype(np.uint8), done, mask[~done],
                      block.rank[document[left]], keys[left], strings[~done][held]]
            out.append((shard, number, len(rows), zstandard.compress(b"".join(map(_column, fields)))))
        if not out:
            return empty
        return pa.table({name: pa.array(values, kind) for (name, kind), values in
                         zip((("shard", pa.int32()), ("block", pa.int32()), ("n", pa.int64()), ("data", pa.binary())), zip(*out))})

    def gathered(block: Block, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        strings = block.data[starts[:, None] + np.minimum(np.arange(width), (counts + length - 2)[:, None])]
        strings[np.arange(width) >= (counts + length - 1)[:, None]] = 0
        return strings

    def compare_all(table: pa.Table) -> pa.Table:
        found, left = [], []
        for n, packed in zip(table.column("n").to_pylist(), table.column("data").to_pylist()):
            raw, at = zstandard.decompress(packed), 0

            def take(kind, count):
                nonlocal at
                values = np.frombuffer(raw, kind, count, at)
                at += values.nbytes
                return values

            document, near, counts, done = take(np.uint32, n), take(np.uint32, n), take(np.uint8, n).astype(np.int64), take(bool, n)
            m = n - int(done.sum())
            mask = (np.uint64(1) << counts.astype(np.uint64)) - np.uint64(1)
            mask[~done], counts = take(np.uint64, m), counts[~done]
            rank, keys, strings = take(np.int64, m), take(np.uint64, m), np.zeros((m, width), np.uint8)
            strings[np.arange(width) < (counts + length - 1)[:, None]] = np.frombuffer(raw, np.uint8, -1, at)
            found.append((document, near, mask, ~done))
            left.append((rank, strings, counts, keys))
        masks = repeated_starts(*map(np.concatenate, zip(*left)), length)
        out, at = [], 0
        for document, near, mask, open_ in found:
            m = int(open_.sum())
            mask[open_] |= masks[at:at + m]
            at += m
            hit = mask != 0
            out.append(b"".join([_column(document[hit]), _column(near[hit]), _column(mask[hit])]))
        return pa.table({"block": table.column("block"), "found": pa.array(out, pa.binary())})

    def cut(texts: pa.Table, results: pa.Table) -> pa.Table:
        block = Block(texts)
        change = np.zeros(len(block.data) + 1, np.int32)
        for raw in results.column("found").to_pylist() if results.num_rows else ():
            n = len(raw) // 16
            document, near, mask = (np.frombuffer(raw, kind, n, at) for kind, at in ((np.uint32, 0), (np.uint32, 4 * n), (np.uint64, 8 * n)))
            first = block.starts[document] + near
            for bit in range(length - GRAM + 1):
                starts = first[(mask >> np.uint64(bit)) & np.uint64(1) == 1] + bit
                np.add.at(change, starts, 1)
                np.add.at(change, starts + length, -1)
        gone = np.cumsum(change[:-1]) > 0
        kept, spans = [], []
        for start, size in zip(block.starts, block.sizes):
            inside = gone[start:start + size]
            if not inside.any():
                kept.append(block.data[start:start + size].tobytes())
                spans.append([])
                continue
            kept.append(block.data[start:start + size][~inside].tobytes())
            edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.view(np.int8), [0]]))).reshape(-1, 2)
            spans.append([{"start": int(a), "length": int(b - a)} for a, b in edges])
        return pa.table({"doc_id": pa.array(block.ids, pa.int64()), "n_bytes": pa.array(block.sizes),
                         "kept": pa.array(kept, pa.binary()),
                         "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))})

    shared = (rows.groupBy("block").applyInArrow(list_keys, "shard int, block int, keys binary, several binary")
              .groupBy("shard").applyInArrow(find_shared, "block int, keys binary"))
    inside = rows.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        compare_inside, "shard int, block int, n long, data binary")
    found = inside.groupBy("shard").applyInArrow(compare_all, "block int, found binary")
    return rows.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_bytes long, kept binary, spans array<struct<start:bigint,length:bigint>>")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes and more from earlier ones."""
    cut = cut_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
