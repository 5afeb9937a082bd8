"""Repair of broken conversations: the cheapest edits that make the roles follow a grammar.

A conversation is an optional system message and then whole exchanges of user and assistant. Exports
lose, repeat, empty and truncate messages. A generalised LR parser reads the roles of a conversation
and may at every point keep a message, give it another role, delete it or insert an empty one. All
its readings go on side by side in a graph-structured stack: readings with the same top state share
one node, and of those that also lead to the same stack below only the one with the least (cost,
edits) goes on. A conversation of any length keeps a handful of readings.

Texts never leave Spark's own operators: the parser sees two letters per message, sent in blocks of
at most ``BLOCK`` messages, so a very long conversation is no large group anywhere before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.llm.components import settled
from engagekit.operators.skew import split_join
from engagekit.operators.tables import assign_dense_ids

#: A talk is empty, or exchanges after at most one system message.
GRAMMAR = (("talk", ()), ("talk", ("exchanges",)), ("talk", ("s", "exchanges")),
           ("exchanges", ("u", "a")), ("exchanges", ("exchanges", "u", "a")))
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}
WHITE_SPACE = " \t\n\x0b\f\r"
BLOCK = 4096

State = frozenset  # of (rule, number of its symbols read)


def _closed(items: Iterable[tuple[int, int]]) -> State:
    """The items and, for each symbol that may come next, the rules that make it."""
    found, new = set(), list(items)
    while new:
        rule, read = item = new.pop()
        if item not in found:
            found.add(item)
            wanted = GRAMMAR[rule][1][read:read + 1]
            new += [(n, 0) for n, (made, _) in enumerate(GRAMMAR) if (made,) == wanted]
    return State(found)


START = _closed((n, 0) for n, (made, _) in enumerate(GRAMMAR) if made == "talk")


@lru_cache(maxsize=None)
def after(state: State, symbol: str) -> State | None:
    """The state after reading ``symbol``, or None where the grammar has no place for it."""
    return _closed((rule, read + 1) for rule, read in state
                   if GRAMMAR[rule][1][read:read + 1] == (symbol,)) or None


@lru_cache(maxsize=None)
def whole_exchange(state: State) -> int:
    """Symbols of the exchange that is complete in ``state``, 0 if none is."""
    return max((read for rule, read in state
                if GRAMMAR[rule][0] == "exchanges" and read == len(GRAMMAR[rule][1])), default=0)


class Readings:
    """All readings of a conversation so far: top state -> stack below -> least (cost, edits)."""

    def __init__(self):
        self.tops = {START: {(): (0, "")}}

    def _join(self, tops: dict, below: tuple, state: State, weight: tuple[int, str]) -> bool:
        """Adds a reading unless an equal stack is as cheap; a complete exchange is reduced first."""
        while size := whole_exchange(state):
            below = (*below, state)[:-size]
            state = after(below[-1], "exchanges")
        links = tops.setdefault(state, {})
        if below in links and links[below] <= weight:
            return False
        links[below] = weight
        return True

    def _advance(self, tops: dict, symbol: str, cost: int, edit: str) -> bool:
        """Reads ``symbol`` on every top that allows it, into ``tops``."""
        changed = False
        for state, links in list(self.tops.items()):
            if following := after(state, symbol):
                for below, (spent, edits) in list(links.items()):
                    changed |= self._join(tops, (*below, state), following, (spent + cost, edits + edit))
        return changed

    def insert(self) -> None:
        """Lets every reading continue with inserted messages."""
        while any([self._advance(self.tops, symbol, INSERT, "I") for symbol in ROLES]):
            pass

    def delete(self, times: int = 1) -> None:
        self.tops = {state: {below: (cost + DELETE * times, edits + "D" * times)
                             for below, (cost, edits) in links.items()} for state, links in self.tops.items()}

    def read(self, initial: str, truncated: bool) -> None:
        """Keeps, reroles or deletes one message."""
        extra, tops = TRUNCATED * truncated, {}
        self._advance(tops, initial, extra, "K")
        for symbol in ROLES:
            self._advance(tops, symbol, extra + REROLE, "R")
        self.delete()
        for state, links in self.tops.items():
            for below, weight in links.items():
                self._join(tops, below, state, weight)
        self.tops = tops

    def take_agreed(self) -> str:
        """Removes and returns the first edits of all readings, as far as they are the same."""
        agreed = commonprefix([edits for links in self.tops.values() for _, edits in links.values()])
        self.tops = {state: {below: (cost, edits[len(agreed):]) for below, (cost, edits) in links.items()}
                     for state, links in self.tops.items()}
        return agreed

    def best(self) -> tuple[int, str]:
        """The cheapest reading that is a whole talk."""
        return min(weight for state, links in self.tops.items()
                   if any(GRAMMAR[rule][0] == "talk" and read == len(GRAMMAR[rule][1]) for rule, read in state)
                   for weight in links.values())


def cheapest_edits(messages: Iterable[tuple[str, str, int]]) -> tuple[int, str]:
    """Least cost and its edits, K, R, D or I each, for messages ``(role initial, mark, copies)``.

    Mark ``d`` demands deletion and ``t`` means truncated; all copies but the first are deleted. Of
    edits that cost the same the alphabetically least are taken.
    """
    readings, agreed = Readings(), []
    for number, (initial, mark, copies) in enumerate(messages, 1):
        if mark != "d":
            readings.insert()
            readings.read(initial, mark == "t")
        if gone := copies - (mark != "d"):
            readings.delete(gone)
        if number % 256 == 0:  # edits would be copied whole for every message otherwise
            agreed.append(readings.take_agreed())
    readings.insert()
    cost, edits = readings.best()
    return cost, "".join([*agreed, edits])


def _kept(edits: str, messages: list[tuple[str, str, int]], first: int) -> Iterator[tuple[int, str | None]]:
    """Place of each message that stays (-1: inserted) and its new role (None: its own)."""
    place, last, left = first - 1, "", 0
    for edit in edits:
        if edit != "I":
            if not left:
                place += 1
                left = messages[place - first][2]
            left -= 1
        if edit != "D":
            last = messages[place - first][0] if edit == "K" else "a" if last == "u" else "u"
            yield (-1 if edit == "I" else place), (None if edit == "K" else ROLES[last])


def _per_conversation(rows: DataFrame, order: str, make: Callable[[Iterator[dict]], dict], schema: str) -> DataFrame:
    """One row per conversation: what ``make`` returns for its rows, which stream by in ``order``."""
    schema = f"conversation {rows.schema['conversation'].dataType.simpleString()}, {schema}"
    types = rows.sparkSession.createDataFrame([], schema).toArrow().schema

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = (row for batch in batches for row in batch.to_pylist())
        results = ({"conversation": conversation, **make(own)}
                   for conversation, own in groupby(given, itemgetter("conversation")))
        while some := list(islice(results, 1000)):
            yield pa.RecordBatch.from_pylist(some, types)

    return rows.repartition("conversation").sortWithinPartitions("conversation", order).mapInArrow(made, schema)


def _repair(blocks: Iterator[dict]) -> dict:
    """Faults and edits of one conversation."""
    blocks = list(blocks)
    messages = [(kind[0], kind[1], copies) for block in blocks for kind, copies in zip(block["kinds"], block["copies"])]
    timed = [block for block in blocks if block["turns"]]
    turns = sum(block["turns"] for block in timed) - sum(a["last"] == b["first"] for a, b in zip(timed, timed[1:]))
    illegal = sum((a[0], b[0]) not in LEGAL_PAIRS for a, b in zip(messages, messages[1:]))
    illegal += sum(copies - 1 for *_, copies in messages)  # no role may follow itself
    cost, edits = cheapest_edits(messages)
    kept = list(_kept(edits, messages, blocks[0]["place"]))
    return {"gaps": timed[-1]["last"] - timed[0]["first"] + 1 - turns if timed else 0,
            **{fault: sum(block[fault] for block in blocks) for fault in ("blank", "duplicate", "truncated")},
            "illegal": illegal, "cost": cost, "audit": edits,
            "places": [place for place, _ in kept], "roles": [role for _, role in kept]}


def _digest(lines: Iterator[dict]) -> dict:
    digest = hashlib.sha256()
    for number, row in enumerate(lines):
        digest.update(b"\n" * (number > 0) + row["line"].encode())
    return {"sha256": digest.hexdigest()}


def _fault(text: Column) -> Column:
    last = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    return F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")


def repair_conversations(messages: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The faults and edits of every conversation, and the repaired messages.

    The first table has per conversation ``gaps`` (turns missing between the first and the last),
    the messages whose first fault is ``blank``, ``duplicate`` (role and text came earlier) or
    ``truncated`` (no closing mark), ``illegal`` neighbours, and the ``cost`` and ``audit`` of the
    cheapest edits. The second has ``position, role, text, edit`` of the messages that stay.

    Messages are read by turn, those without one first, then by role and text. A null role or text
    counts as one space, so such a message gets another role or is blank; rows without an id form a conversation
    of their own. Repeated rows are copies of a message. Other columns are not looked at.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    rows = (messages.select(F.col(id_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"),
                            text(role_col).alias("role"), text(text_col).alias("text"))
            .groupBy("conversation", "turn", "role", "text").agg(F.count("*").alias("copies"))
            .withColumn("said", F.sha2(F.to_json(F.struct("conversation", "role", "text")), 256)))
    rows = settled(rows)
    first = rows.groupBy("said").agg(F.min(F.struct("turn")).alias("first"))  # null sorts first
    rows = split_join(rows, first, "said").withColumn("again", ~F.col("turn").eqNullSafe(F.col("first.turn")))
    fault = _fault(F.col("text"))
    fault = F.when(F.col("again") & ~fault.eqNullSafe(F.lit("blank")), "duplicate").otherwise(fault)
    order = [F.col("conversation"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    placed = assign_dense_ids(rows.withColumn("fault", fault).drop("said", "first", "again"), order, "place")

    initial = F.left("role", F.lit(1))
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", "t").otherwise("k")
    kind = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), mark)
    copies = lambda name: F.sum(F.when(F.col("fault") == name, F.col("copies")).otherwise(0))
    more = F.when(~F.col("fault").eqNullSafe(F.lit("blank")), F.col("copies") - 1).otherwise(0)
    one = lambda name: F.count_if(F.col("fault") == name)
    blocks = (placed.groupBy("conversation", F.floor(F.col("place") / BLOCK).alias("block"))
              .agg(F.min("place").alias("place"), F.min("turn").alias("first"), F.max("turn").alias("last"),
                   F.size(F.collect_set("turn")).alias("turns"),
                   copies("blank").alias("blank"), one("truncated").alias("truncated"),
                   (F.count_if(F.col("fault") == "duplicate") + F.sum(more)).alias("duplicate"),
                   F.sort_array(F.collect_list(F.struct("place", kind.alias("kind"), "copies"))).alias("list"))
              .select("conversation", "block", "place", "first",
                      "last", "turns", "blank", "truncated", "duplicate",
                      F.col("list.kind").alias("kinds"), F.col("list.copies").alias("copies")))
    repairs = settled(_per_conversation(
        blocks, "block", _repair, "gaps long, blank long, duplicate long, truncated long, illegal long, "
                                  "cost long, audit string, places array<long>, roles array<string>"))
    edits = repairs.select("conversation", F.posexplode(F.arrays_zip("places", "roles")).alias("position", "edit"))
    kept = edits.select("conversation", "position", F.col("edit.places").alias("place"), F.col("edit.roles").alias("new_role"))
    own = placed.select("place", "role", "text")
    found = kept.where("place >= 0").join(own, "place").unionByName(
        kept.where("place < 0").withColumns({"role": F.lit(None).cast("string"), "text": F.lit("")}))
    edit = F.when(F.col("place") < 0, "insert").when(F.col("new_role").isNotNull(), "rerole").otherwise("keep")
    repaired = found.select(F.col("conversation").alias(id_col), "position",
                            F.coalesce("new_role", "role").alias("role"), "text", edit.alias("edit"))
    return repairs.drop("places", "roles").withColumnRenamed("conversation", id_col), repaired


def transcript_digests(repaired: DataFrame, *, id_col: str = "conv_id") -> DataFrame:
    """``(id, sha256)`` of each conversation written as lines ``role:text``.

    The lines are hashed as they stream by, so no conversation has to fit in memory.
    """
    lines = repaired.select(F.col(id_col).alias("conversation"), "position",
                            F.concat("role", F.lit(":"), "text").alias("line"))
    return _per_conversation(lines, "position", _digest, "sha256 string").withColumnRenamed("conversation", id_col)
