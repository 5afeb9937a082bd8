"""Token ids and token counts of whole texts.

Byte-level vocabularies have a fast encoder, which takes a text in one call unless it holds special strings.
Any other text is encoded word by word with a cache. It is cut before every single space that a non-space
character follows. Byte-level BPE never merges across such a space, so the pieces' ids joined are the text's
ids, and each distinct piece is encoded once per worker.
SentencePiece models keep the same cuts where no two white-space characters meet; other texts are
encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pieces longer than this are encoded each time instead of being kept.
KEPT_PIECE_CHARS = 48
#: A worker's cache starts anew beyond this many pieces (about 100 MB).
KEPT_PIECES = 600_000
#: Texts of one encoding batch, in bytes; a longer text is a batch of its own.
BATCH_BYTES = 8 << 20

SAFE_CUT = re.compile(r" (?=\S)")
WHITE_RUN = re.compile(r"\s\s")
# Possessive, so that runs are matched without keeping ways back.
BYTE_LEVEL_PATTERN = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
                      r"|\s++$|\s+(?!\S)|\s")
# Splits texts where no two white-space characters meet in the same way, and faster since it never looks ahead.
SINGLE_SPACE_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the others take code points from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def _byte_level(spec: dict):
    """A faster encoder with the same merges, or None if the file is of another kind."""
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", ())]
    vocab = model["vocab"]
    ranked = [vocab.get(a + b, -1) for a, b in merges]
    if (model.get("type") != "BPE" or before.get("type") != "ByteLevel" or spec.get("normalizer")
            or before.get("add_prefix_space") or not before.get("use_regex", True)
            or ranked != sorted(ranked)):
        return None
    import tiktoken

    special, byte_of = {t["content"] for t in spec["added_tokens"]}, _printable_bytes()
    ranks = {bytes(byte_of[c] for c in word): i for word, i in vocab.items() if word not in special}
    any_text, single_spaced = (
        tiktoken.Encoding("byte_level", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        for pattern in (BYTE_LEVEL_PATTERN, SINGLE_SPACE_PATTERN))
    return lambda text: any_text(text) if WHITE_RUN.search(text) else single_spaced(text)


class TextEncoder(dict):
    """Ids of whole texts as little-endian unsigned 32-bit values; keeps frequent pieces."""

    def __init__(self, path: str):
        super().__init__()
        self.fast = self.special = None
        self.cuts = True
        self.sentencepiece = path.endswith(".model")
        if self.sentencepiece:
            import sentencepiece

            self.whole = sentencepiece.SentencePieceProcessor(model_file=path).encode
            return
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            raw = file.read()
        library = Tokenizer.from_str(raw)
        library.no_truncation()
        library.no_padding()
        self.whole = lambda text: library.encode(text, add_special_tokens=False).ids
        spec = json.loads(raw)
        self.fast = _byte_level(spec)
        if added := [t["content"] for t in spec.get("added_tokens") or ()]:
            self.special = re.compile("|".join(map(re.escape, added))).search
            self.cuts = not any(" " in text for text in added)

    def _encode(self, text: str) -> bytes:
        plain = self.fast and not (self.special and self.special(text))
        return array("I", self.fast(text) if plain else self.whole(text)).tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode(piece if self.sentencepiece else " " + piece)
        if len(piece) <= KEPT_PIECE_CHARS:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if self.fast and not (self.special and self.special(text)):
            return array("I", self.fast(text)).tobytes()
        runs = WHITE_RUN.search(text)
        if not self.cuts or self.sentencepiece and (runs or text != text.strip()):
            return self._encode(text)
        first, *rest = SAFE_CUT.split(text) if runs else text.split(" ")
        return (self._encode(first) if first else b"") + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a vocabulary file."""
    return TextEncoder(path)


def by_bytes(batch: pa.RecordBatch, column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts add up to ``most`` bytes, or hold one longer text."""
    start = held = 0
    for k, size in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        if k > start and held + (size or 0) > most:
            yield batch.slice(start, k - start)
            start, held = k, 0
        held += size or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def count_tokens(docs: DataFrame, tokenizer: str, *, id_col: str = "doc_id",
                 text_col: str = "text", limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it exceeds ``limit`` tokens.

    ``tokenizer`` is a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file. Only ids and
    lengths leave the Python workers. A null text counts as empty; every row gives one row.
    """
    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for part in by_bytes(batch, "text"):
                counts = [len(encode(text)) // 4 for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pc.cast(pc.binary_length(part.column("text")), pa.int64()),
                     pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(lengths, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def documents_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table in the 50k byte-level vocabulary."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        tokenizer_path("byte_bpe_50k.json"))
