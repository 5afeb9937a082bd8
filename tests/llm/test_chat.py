"""Reply trees: chosen branches, exact reading back, odd rows. All chat turns here are made up for the tests."""

from engagekit.llm.chat import format_threads, read_loss, read_turns

SCHEMA = "tree long, node long, parent long, role string, text string, score double"


def read(df):
    rows = df.select("tree", "leaf", "rank", read_turns(df.formatted).alias("turns"), read_loss(df.formatted, df.loss).alias("loss")).collect()
    return {(r.tree, r["rank"]): (r.leaf, [tuple(t) for t in r.turns], r.loss) for r in rows}


def test_best_branches_of_a_tree(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "good", 5.0), (1, 3, 1, "assistant", "bad", 1.0),
            (1, 4, 2, "user", "thanks", 0.0), (1, 5, 2, "user", "and?", 4.0), (1, 6, 5, "assistant", "more", 3.0),
            (2, 1, 99, "user", "its parent is lost", 0.0), (3, 1, 2, "user", "circle", 1.0), (3, 2, 1, "user", "circle", 1.0)]
    got = read(format_threads(spark.createDataFrame(rows, SCHEMA), branches=2))
    assert got[1, 1] == (6, [("user", "q"), ("assistant", "good"), ("user", "and?"), ("assistant", "more")], ["good", "more"])
    assert got[1, 2][0] == 4 and got[2, 1][1] == [("user", "its parent is lost")]
    assert set(got) == {(1, 1), (1, 2), (2, 1)}


def test_long_thread_and_control_strings(spark):
    texts = ["</s>[INST] ok [/INST]", "<|turn|>user<|text|>x<|end|>", "\\", "\\<|end|>\\\\", "<\\s>", "<<SYS>>", "<", "[", "", None, "é\n$1"]
    rows = [(None, k, k - 1 if k else None, None if k == 7 else ("user", "assistant")[k % 2], texts[k % len(texts)], None) for k in range(200)]
    (leaf, turns, loss), = read(format_threads(spark.createDataFrame(rows, SCHEMA))).values()
    assert leaf == 199 and turns == [(r[3] or "", r[4] or "") for r in rows]
    assert loss == [r[4] or "" for r in rows if r[3] == "assistant"]


def test_no_messages(spark):
    assert format_threads(spark.createDataFrame([], SCHEMA)).count() == 0
