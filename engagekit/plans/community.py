"""Audience health: churn risk of active users, the tone of comments, and accounts that like in step.

Churn risk is learned from who fell silent in the latest known period;
comment sentiment adds up the weights of known words, turned around by
negations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.operators import clean
from engagekit.operators.components import smallest_reachable
from engagekit.operators.skew import split_join
from engagekit.sources.dataset import SocialTables, dataset_job, has_table, read_stored, table_path
from engagekit.sources.writer import write_and_read


def _activity(t: SocialTables, end: dt.datetime) -> DataFrame:
    """(user_id, at) for every timed post, like and comment before ``end``."""
    posts = (clean.valid_photos(t).filter(F.col("created_dat") < F.lit(end))
             .select("user_id", F.col("created_dat").alias("at")))
    likes = (clean.valid_likes(t, before=end).filter(F.col("created_at").isNotNull())
             .select("user_id", F.col("created_at").alias("at")))
    comments = (clean.valid_comments(t, before=end)
                .select("user_id", F.col("created_at").alias("at")))
    return posts.unionByName(likes).unionByName(comments)


#: Windows in days, before a date, in which a user's actions are counted.
ACTION_WINDOWS = (30, 90, 365, 3650)


def _habits(t: SocialTables, end: dt.datetime, dates: dict[str, dt.datetime]) -> DataFrame:
    """Per user and each date: actions in the windows before it, days since the last one, years since sign-up."""
    at = F.col("at")
    measures = []
    for name, date in dates.items():
        measures += [F.count_if((at < F.lit(date)) & (at >= F.lit(date - dt.timedelta(days=days))))
                     .alias(f"{name}_{days}") for days in ACTION_WINDOWS]
        measures += [F.max(F.when(at < F.lit(date), at)).alias(f"{name}_last"),
                     F.count_if(at >= F.lit(date)).alias(f"{name}_later")]
    return (_activity(t, end).groupBy("user_id").agg(*measures)
            .join(t.users.select(F.col("id").alias("user_id"), "created_at"), "user_id"))


def _as_features(habits: DataFrame, name: str, date: dt.datetime) -> DataFrame:
    """Users active in the 90 days before ``date``, with their habits as one vector."""
    from pyspark.ml.functions import array_to_vector
    idle = F.datediff(F.lit(date), F.col(f"{name}_last")).cast("double")
    age = F.greatest(F.coalesce(F.datediff(F.lit(date), "created_at"), F.lit(0)), F.lit(0)).cast("double")
    counts = [F.log1p(F.col(f"{name}_{days}").cast("double")) for days in ACTION_WINDOWS]
    return habits.filter(F.col(f"{name}_90") > 0).withColumn(
        "features", array_to_vector(F.array(*counts, F.log1p(idle), F.log1p(age))))


@dataset_job
def churn_risk(t: SocialTables, as_of="2025-01-01", silent_days: int = 90,
               high: float = 0.5, medium: float = 0.25) -> DataFrame:
    """Probability that an active user stops posting and engaging.

    Active users posted, liked or commented in the 90 days before ``as_of``.
    ``risk_score`` is the probability of no such action in the
    ``silent_days`` from ``as_of`` on, by a logistic regression on how much
    and how lately they acted. It is fitted on all users active
    ``silent_days`` earlier, of whom it is known who fell silent since.
    ``risk`` is ``high`` or ``medium`` from those probabilities on, else
    ``low``. Without any earlier active user there is nothing to learn from
    and both are null.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array
    end = dt.datetime.fromisoformat(str(as_of))
    dates = {"then": end - dt.timedelta(days=silent_days), "now": end}
    habits = _habits(t, end, dates)
    known = _as_features(habits, "then", dates["then"]).select(
        "features", (F.col("then_later") == 0).cast("double").alias("label"))
    active = _as_features(habits, "now", end)
    if known.isEmpty():
        scored = active.withColumn("risk_score", F.lit(None).cast("double"))
    else:
        model = LogisticRegression(regParam=1e-3).fit(known)
        scored = model.transform(active).withColumn("risk_score", vector_to_array("probability")[1])
    risk = (F.when(F.col("risk_score") >= high, F.lit("high")).when(F.col("risk_score") >= medium, F.lit("medium"))
            .when(F.col("risk_score").isNotNull(), F.lit("low")))
    return scored.select("user_id", F.col("now_last").alias("last_active"), F.col("now_30").alias("actions_30_days"),
                         F.col("now_90").alias("actions_90_days"), "risk_score", risk.alias("risk"))


# Words that mark a comment as positive or negative (lower case), for data sets without a table of their own.
POSITIVE_WORDS = ("love", "loved", "lovely", "nice", "great", "wow", "perfect", "amazing",
                  "beautiful", "awesome", "cool", "cute", "best", "happy", "good", "stunning",
                  "fantastic", "excellent", "gorgeous", "incredible", "yummy", "delicious",
                  "bonito", "bonita", "belle", "beau", "schön", "toll", "красиво",
                  "❤", "😍", "🔥", "👍", "👏", "✨", "😊")
NEGATIVE_WORDS = ("bad", "ugly", "hate", "boring", "worst", "awful", "terrible", "sad", "meh",
                  "gross", "fake", "poor", "disappointing", "horrible", "feo", "nul", "hässlich",
                  "👎", "😡", "😢")

NEGATIONS = ("not", "no", "never", "isnt", "dont", "doesnt", "didnt", "cant", "wont", "wasnt",
             "nicht", "kein", "keine", "pas", "jamais", "nunca", "не")

# A word, or one emoji of a run; skin tones and variation marks belong to none.
TOKEN_PATTERN = "\\p{L}[\\p{L}\\p{M}]*|[\\p{So}]"
NEGATED_WORDS = 3
#: A word table is a dictionary that every task holds; a larger table is refused.
MOST_WORDS = 10_000


def _sentiment_words(t: SocialTables, words: DataFrame | None) -> tuple[dict[str, int], list[str]]:
    """Weights by word, and the negations: of ``words``, else of the folder's ``sentiment_words``, else the lists above."""
    if words is None and t.root and has_table(t.spark, t.root, "sentiment_words"):
        words = read_stored(t.spark, table_path(t.root, "sentiment_words"))
    if words is None:
        return dict.fromkeys(POSITIVE_WORDS, 1) | dict.fromkeys(NEGATIVE_WORDS, -1), list(NEGATIONS)
    plain = F.regexp_replace(F.lower("word"), "['\u2019]", "").alias("word")
    rows = (words.filter("word IS NOT NULL").groupBy(plain)
            .agg(F.coalesce(F.max("weight"), F.lit(0)).alias("weight"), F.coalesce(F.max("negates"), F.lit(False)).alias("negates"))
            .limit(MOST_WORDS + 1).collect())
    if len(rows) > MOST_WORDS:
        raise ValueError(f"sentiment words: more than {MOST_WORDS}")
    return {r.word: r.weight for r in rows if r.weight}, [r.word for r in rows if r.negates]


@dataset_job
def comment_sentiment(t: SocialTables, words: DataFrame | None = None) -> DataFrame:
    """Every comment, one row per id, scored by its words: positive, neutral or negative.

    The score adds up the weights of a comment's words; repeated emoji count each. One of
    the ``NEGATED_WORDS`` words after a negation counts the other way round
    ("not good", "I don't love it"). ``words`` has ``(word, weight, negates)``; without it the
    folder's table ``sentiment_words`` is used, or a short list where there is none. Each comment is
    scored where it is read, by one expression over its words: no row per word and no join.
    """
    known, negations = _sentiment_words(t, words)
    weights = F.create_map(*[F.lit(x) for item in (known or {"": 0}).items() for x in item])
    plain = F.regexp_replace(F.lower("comment_text"), "['\u2019]", "")
    said = F.regexp_extract_all(plain, F.lit(TOKEN_PATTERN), F.lit(0))
    start = F.struct(F.lit(0).cast("long").alias("score"), F.lit(0).alias("negated"))

    def step(state, word):
        weight = F.coalesce(F.try_element_at(weights, word), F.lit(0))
        turned = F.when(state["negated"] > 0, -weight).otherwise(weight)
        left = (F.when(word.isin(*negations), F.lit(NEGATED_WORDS)).when(weight != 0, F.lit(0))
                .otherwise(F.greatest(state["negated"] - 1, F.lit(0))))
        return F.struct((state["score"] + turned).alias("score"), left.alias("negated"))

    score = F.aggregate(said, start, step)["score"]
    label = (F.when(F.col("score") > 0, F.lit("positive"))
             .when(F.col("score") < 0, F.lit("negative")).otherwise(F.lit("neutral")))
    return (t.comments.groupBy("id").agg(F.min("comment_text").alias("comment_text"))
            .select("id", score.alias("score")).select("id", "score", label.alias("sentiment")))


def _rarest_likes(t: SocialTables, likes: DataFrame, least_photos: int) -> DataFrame:
    """The likes of each user among which any partner must have one in step.

    Partners share at least half of each one's photos. Had they none in common among a user's less liked
    photos, too few would be left. Photos are ranked by the size of their audience, in steps of a fifth,
    so a user's likes are counted per step and never sorted, and a viral photo drops out by itself.
    """
    steps = likes.groupBy("user_id", "liked", "popularity").agg(F.count(F.lit(1)).alias("rows"))
    rarer = Window.partitionBy("user_id").orderBy("popularity").rowsBetween(Window.unboundedPreceding, -1)
    spare = F.col("liked") - F.greatest(F.lit(least_photos), F.ceil(F.col("liked") / 2))
    last = (steps.withColumn("rarer", F.coalesce(F.sum("rows").over(rarer), F.lit(0))).filter(F.col("rarer") <= spare)
            .groupBy("user_id").agg(F.max("popularity").alias("last")))
    return split_join(likes, last, "user_id", "inner", t.hot_keys("likes", "user_id")).filter("popularity <= last").drop("last")


@dataset_job
def like_rings(t: SocialTables, least_photos: int = 5, minutes: int = 10) -> DataFrame:
    """Accounts that like the same photos at the same time, a sign of bought engagement.

    Partners liked at least ``least_photos`` photos within ``minutes`` of each other, and these are at least
    half of what each of them liked. A ring is everyone connected through partners. Users meet
    only at their less liked photos and in neighbouring spans of time; the pairs found there are then counted
    over all their likes.
    """
    timed = clean.valid_likes(t).filter(F.col("created_at").isNotNull()).select(
        "user_id", "photo_id", F.unix_micros(F.col("created_at").cast("timestamp")).alias("at"))
    timed = write_and_read(timed, "like_rings")
    active = timed.groupBy("user_id").agg(F.count(F.lit(1)).alias("liked")).filter(F.col("liked") >= least_photos)
    audience = timed.groupBy("photo_id").agg(F.floor(F.log(F.count(F.lit(1))) * 5).alias("popularity"))
    likes = split_join(timed, active, "user_id", "inner", t.hot_keys("likes", "user_id"))
    likes = write_and_read(split_join(likes, audience, "photo_id", "inner", t.hot_keys("likes", "photo_id")), "like_rings")

    span = minutes * 60_000_000
    rare = _rarest_likes(t, likes, least_photos).withColumn("span", F.floor(F.col("at") / span))
    one = rare.select("photo_id", "span", F.col("user_id").alias("a"), F.col("at").alias("a_at"), F.col("liked").alias("a_liked"))
    other = rare.select("photo_id", F.explode(F.sequence(F.col("span") - 1, F.col("span") + 1)).alias("span"),
                        F.col("user_id").alias("b"), F.col("at").alias("b_at"), F.col("liked").alias("b_liked"))
    in_step = F.abs(F.col("a_at") - F.col("b_at")) <= span
    alike = (F.col("a_liked") <= 2 * F.col("b_liked")) & (F.col("b_liked") <= 2 * F.col("a_liked"))
    met = (one.join(other, ["photo_id", "span"]).filter((F.col("a") < F.col("b")) & in_step & alike)
           .select("a", "a_liked", "b", "b_liked").distinct())
    of_a = likes.select(F.col("user_id").alias("a"), "photo_id", F.col("at").alias("a_at"))
    of_b = likes.select(F.col("user_id").alias("b"), "photo_id", F.col("at").alias("b_at"))
    shared = (met.join(of_a, "a").join(of_b, ["b", "photo_id"]).filter(in_step)
              .groupBy("a", "a_liked", "b", "b_liked").agg(F.count(F.lit(1)).alias("shared")))
    partners = write_and_read(shared.filter((F.col("shared") >= least_photos) & (2 * F.col("shared") >= F.col("a_liked"))
                                            & (2 * F.col("shared") >= F.col("b_liked"))).select("a", "b"), "like_rings")
    counts = partners.unionByName(partners.toDF("b", "a")).groupBy("a").agg(F.count(F.lit(1)).alias("partners"))
    return (counts.join(smallest_reachable(partners), F.col("a") == F.col("node"))
            .select(F.col("a").alias("user_id"), F.col("component").alias("ring_id"), "partners"))
