"""Near-duplicate texts by SimHash: fingerprints that differ in at most two of their 64 bits.

Links are found by the pigeonhole principle. A fingerprint is split into four blocks of 16 bits; two
fingerprints that differ in at most two bits agree on at least two blocks, so every link meets under
one of six block pairs. There the bit distance is verified.

A group of near copies can fill a block pair with thousands of fingerprints. Comparing all of them
would grow with the square of the group, so such full block pairs are linked through common
neighbours: two fingerprints are within two bits exactly when some value is within one bit of both.
Each member gives 65 rows there, whatever the size of its group, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.components import settled, smallest_reachable, whole_rows
from engagekit.llm.tokens import by_bytes

SEED = 42
BLOCKS, BLOCK_BITS = 4, 16
#: Block pairs with more fingerprints than this are linked through common neighbours.
COMPARED_AT_MOST = 64
#: One bit of each byte, and how many such values add up without leaving their bytes.
LOW_BITS, LANE_SUMS = np.uint64(0x0101010101010101), 255


def shingle_hashes(text: bytes, words: int) -> list[int]:
    """XXH64 of each run of ``words`` words, ASCII letters in lower case."""
    from xxhash import xxh64_intdigest

    found = text.lower().split()
    if not found:
        return []
    joined = b" ".join(found)
    if len(found) <= words:
        return [xxh64_intdigest(joined, SEED)]
    ends = list(accumulate(len(word) + 1 for word in found))
    return [xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip([0, *ends], ends[words - 1:])]


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For consecutive groups of hashes: a value whose bits are set in over half of each group."""
    out = np.zeros(len(sizes), np.uint64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return out
    sizes = sizes[filled]
    pieces = -(-sizes // LANE_SUMS)  # each group is summed in pieces that fit a byte
    first = np.cumsum(pieces) - pieces
    inside = np.arange(pieces.sum()) - np.repeat(first, pieces)
    starts = np.repeat(np.cumsum(sizes) - sizes, pieces) + inside * LANE_SUMS
    found = np.zeros(len(sizes), np.uint64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & LOW_BITS, starts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        most = 2 * counts > sizes[:, None]
        places = np.uint64(1) << (np.arange(8, dtype=np.uint64) * np.uint64(8) + np.uint64(bit))
        found |= (most * places).sum(axis=1, dtype=np.uint64)
    out[filled] = found
    return out


def fingerprints(docs: DataFrame, *, words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, fingerprint long)`` of every whole text; a text without words has fingerprint zero."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                rows = [shingle_hashes(text, words)
                        for text in part.column("text").cast(pa.binary()).to_pylist()]
                sizes = np.fromiter(map(len, rows), np.int64, len(rows))
                flat = np.fromiter((h for row in rows for h in row), np.uint64, int(sizes.sum()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_col), pa.array(majority_bits(flat, sizes).view(np.int64))],
                    [id_col, "fingerprint"])

    rows = docs.select(id_col, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(hashed, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, fingerprint long")


def close_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values of ``fingerprint`` within two bits.

    Full block pairs give links to one member per common neighbour instead of every pair.
    """
    blocks = [F.shiftrightunsigned("fingerprint", BLOCK_BITS * k).bitwiseAND((1 << BLOCK_BITS) - 1)
              for k in range(BLOCKS)]
    keys = F.array(*[F.struct(F.lit(k).alias("pair"),
                              F.shiftleft(blocks[i], BLOCK_BITS).bitwiseOR(blocks[j]).alias("blocks"))
                     for k, (i, j) in enumerate(combinations(range(BLOCKS), 2))])
    keyed = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    sizes = keyed.groupBy("pair", "blocks").count().where("count > 1")
    met = settled(keyed.join(sizes, ["pair", "blocks"]))

    few = met.where(F.col("count") <= COMPARED_AT_MOST).select("pair", "blocks", "fingerprint")
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = (few.withColumnRenamed("fingerprint", "a")
             .join(few.withColumnRenamed("fingerprint", "b"), ["pair", "blocks"])
             .where((F.col("a") < F.col("b")) & (distance <= 2)).select("a", "b"))

    flips = F.array(F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), k) for k in range(64)])
    many = met.where(F.col("count") > COMPARED_AT_MOST).select("fingerprint").distinct()
    near = many.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("neighbour"))
    least = near.groupBy("neighbour").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n"))
    shared = (near.join(least.where("n > 1"), "neighbour").where("fingerprint > b")
              .select(F.col("fingerprint").alias("a"), "b"))
    return pairs.union(shared).distinct()


def near_duplicates(docs: DataFrame, *, words: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Every row's fingerprint (16 hex digits) and the smallest id reachable over close fingerprints.

    Equal fingerprints are linked, those of texts without words too. Null texts count as empty.
    Rows with a null id take part, but never name a component unless it holds no other id.
    """
    prints = settled(fingerprints(docs, words=words, id_col=id_col, text_col=text_col))
    first = settled(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    groups = smallest_reachable(close_links(first))
    named = first.join(groups, first.fingerprint == groups.node, "left").select(
        first.fingerprint, "first_id", F.coalesce("component", first.fingerprint).alias("component"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, *, words: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, all columns kept.

    Documents are told apart by id and text, so of different ones that share an id each is judged on its
    own. One without an id stays only in a group without any other.
    """
    key = F.struct(F.col(id_col).isNull().alias("absent"), F.col(id_col).alias("id"),
                   F.md5(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("text"))
    keyed = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    gone = (near_duplicates(keyed, words=words, id_col="key", text_col="text")
            .where(F.col("key") != F.col("component_id")).select("key"))
    return whole_rows(docs, key=key).join(gone, "key", "left_anti").select("row.*")


def documents_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table over three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3)
