"""Benchmark passages in training documents: found word by word, then cut or dropped with their document.

Every run of ``WINDOW`` words of a benchmark item is a window; an item of fewer words is one window.
The distinct windows form a hash set that is sent to all tasks, and each run of words of a document is
looked up in it. The set holds the words themselves, so a hit is verified where it is found.

Documents are scanned in overlapping pieces. Whatever ten words a passage has, five of them fill one
of the places 1-5, 6-10 and so on of its piece; so looking up those fives in the fives of the benchmark
finds every piece worth a closer look, at a tenth of the cost. A benchmark too large to send to all
tasks (``SENT_WINDOWS``) is joined by a shuffle instead, without that first look. All work stays in
Spark's own functions.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.components import settled, whole_rows

WINDOW = 10
#: Words consist of ASCII letters and digits and of everything beyond ASCII; this lies between them.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LETTER = BETWEEN[:1] + "^" + BETWEEN[1:-1]
#: Windows sent to every task, about 100 bytes each.
SENT_WINDOWS = 500_000
PIECE = 60


def plain(text: Column) -> Column:
    """The text as a string; null counts as empty."""
    return F.coalesce(text.cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(plain(text), BETWEEN), "")


def folded(text: Column) -> Column:
    """The text with A to Z, and no other letters, in lower case."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _runs(length: Column | int, most: Column | int, step: int = 1) -> Column:
    """Up to ``most`` runs of ``length`` consecutive ``words``, one every ``step`` words, each joined by spaces."""
    last = F.least(F.size("words") - length + 1, most)
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1)), F.lit(step)),
                                        lambda start: F.array_join(F.slice("words", start, length), " ")))


def benchmark_windows(benchmark: DataFrame, *, id_col: str = "item_id", text_col: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """The distinct ``(item, run, length)``. Items without words have none; items without an id have no ``item``."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window)))
    runs = items.select("item", "length", F.explode(_runs(F.col("length"), F.size("words"))).alias("run"))
    return runs.withColumn("run", folded(F.col("run"))).distinct()


def _worth_a_look(pieces: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """The pieces that share an aligned half window with the benchmark, all letters in lower case."""
    seen = []
    for half in {(length + 1) // 2 for length in lengths}:
        own = windows.where(F.floor((F.col("length") + 1) / 2) == half).withColumn("words", F.split("run", " "))
        halves = own.select(F.explode(_runs(half, F.size("words"))).alias("half")).select(F.lower("half").alias("half"))
        found = pieces.select("*", F.explode(_runs(half, F.size("words"), half)).alias("half"))
        seen.append(found.withColumn("half", F.lower("half")).join(F.broadcast(halves.distinct()), "half", "left_semi"))
    return reduce(DataFrame.union, seen).drop("half").distinct()


def _key(id_col: str, text_col: str) -> dict[str, Column]:
    """Rows are told apart by id and text, since ids may be absent or repeated."""
    return {"_id": F.col(id_col), "_sha": F.sha2(plain(F.col(text_col)), 256)}


def _matching(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    right = right.withColumnsRenamed({"_id": "_of_id", "_sha": "_of_sha"})
    same = F.col("_id").eqNullSafe(F.col("_of_id")) & (F.col("_sha") == F.col("_of_sha"))
    return left.join(right, same, how).drop("_of_id", "_of_sha")


def leaks(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
          window: int = WINDOW) -> DataFrame:
    """``(_id, _sha, hit_words, items)`` of each distinct document with a benchmark window.

    ``hit_words`` are the numbers, from 0, of all words inside a window; ``items`` the ids of the
    benchmark items with such windows, sorted as strings.
    """
    windows = settled(benchmark_windows(benchmark, window=window))
    lengths = [row.length for row in windows.select("length").distinct().collect()]  # at most ``window``
    runs = windows.select("run").distinct()

    texts = docs.select(*[key.alias(name) for name, key in _key(id_col, text_col).items()], words_of(F.col(text_col)).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(PIECE))
    cuts = F.transform(starts, lambda start: F.struct(start.alias("start"), F.slice("words", start + 1, PIECE + window - 1).alias("words")))
    pieces = texts.select("_id", "_sha", F.inline(cuts))
    if lengths and windows.count() <= SENT_WINDOWS:
        pieces = settled(_worth_a_look(pieces, windows, lengths))
        runs, windows = F.broadcast(runs), F.broadcast(windows)
    hits = []
    for length in lengths or [window]:
        found = pieces.select("_id", "_sha", "start", F.posexplode(_runs(length, F.lit(PIECE))).alias("place", "run"))
        word = F.col("start") + F.col("place")
        hits.append(found.withColumn("run", folded(F.col("run"))).join(runs, "run").select(
            "_id", "_sha", "run", F.sequence(word, word + length - 1).alias("words")))
    hits = settled(reduce(DataFrame.union, hits))
    words = (hits.select("_id", "_sha", F.explode("words").alias("word")).groupBy("_id", "_sha")
             .agg(F.sort_array(F.collect_set("word")).alias("hit_words")))
    items = (hits.select("_id", "_sha", "run").distinct().join(windows, "run").groupBy("_id", "_sha")
             .agg(F.sort_array(F.collect_set("item")).alias("items")))
    return _matching(words, items, "inner")


def leak_report(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                window: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, and the ``hit_words`` and ``items`` found in it, if any."""
    counted = docs.select(*[key.alias(name) for name, key in _key(id_col, text_col).items()], F.size(words_of(F.col(text_col))).cast("long").alias("n_words"))
    found = leaks(docs, benchmark, id_col=id_col, text_col=text_col, window=window)
    return _matching(counted, found, "left").drop("_sha").withColumnRenamed("_id", id_col)


def remove_leaks(docs: DataFrame, benchmark: DataFrame, *, whole: bool = False, id_col: str = "doc_id",
                 text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents without benchmark passages, all columns kept; with ``whole`` their documents go.

    A passage is cut from the first to the last letter of its words; everything around it stays.
    """
    found = leaks(docs, benchmark, id_col=id_col, text_col=text_col, window=window)
    given = whole_rows(docs, **_key(id_col, text_col))
    if whole:
        return _matching(given, found, "left_anti").select("row.*")
    text = plain(F.col(f"row.{text_col}"))
    # Words and what lies between them take turns; part 0 is a word or not.
    parts = F.split(text, f"(?<={LETTER})(?!{LETTER})|(?<!{LETTER})(?={LETTER})")
    shift = F.when(text.rlike(f"^{LETTER}"), 0).otherwise(1)
    cut = _matching(given, found, "left").withColumns({"_parts": F.when(F.col("hit_words").isNotNull(), parts), "_shift": shift})
    after_hit = F.array_intersect("hit_words", F.transform("hit_words", lambda word: word + 1))
    gone = F.array_union(F.transform("hit_words", lambda word: 2 * word + F.col("_shift")),
                         F.transform(after_hit, lambda word: 2 * word - 1 + F.col("_shift")))
    left = F.array_except(F.sequence(F.lit(0), F.size("_parts") - 1), gone)
    new = F.when(F.col("hit_words").isNull(), F.col(f"row.{text_col}")).otherwise(
        F.array_join(F.transform(left, lambda n: F.get("_parts", n)), ""))
    return cut.withColumn("row", F.col("row").withField(f"`{text_col}`", new)).select("row.*")


def documents_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each of all ``documents`` stands in the ``benchmark``, and in which of its items."""
    report = leak_report(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    count = lambda name: F.coalesce(F.size(name), F.lit(0)).cast("long")
    items = F.coalesce(F.array_join("items", ","), F.lit(""))
    return report.select("doc_id", "n_words", count("hit_words").alias("n_hit"), count("items").alias("n_items"),
                         F.sha2(items, 256).alias("items_sha256"), F.col("hit_words").isNotNull().alias("contaminated"))
