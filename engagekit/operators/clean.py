"""The tables as their keys declare them, built once per plan.

The exports are not cleaned: rows repeat, pairs meant to be unique occur
twice and some rows name photos that were deleted. The analyses count as the
declared keys require:

* a comment id, a (user, photo) like, a (follower, followee) follow and a
  (photo, tag) pair each count once; a repeated like or follow keeps its
  earliest non-null time;
* rows naming a user, photo or tag that does not exist are ignored, and a
  photo whose author does not exist counts as missing.

Shuffle economy: each fact table is first semi-joined to users on its user
column (one hash shuffle by user id) and de-duplicated on a key that starts
with that user column, which needs no second shuffle. When a very active
account is hot, its rows take the broadcast side of the hot-key split and
the de-duplication shuffles on its whole key instead. The check against
photos is keyed on photo id, where the viral photo lives, so it uses the hot
key split of ``operators.skew``. Aggregates per photo skip that check and
join the already aggregated counts to photos instead (``operators.stats``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.operators.skew import deal, split_join
from engagekit.sources.dataset import SocialTables


def user_keys(t: SocialTables, name: str = "user_id") -> DataFrame:
    """Existing user ids as one column called ``name``."""
    return t.users.select(F.col("id").alias(name))


def valid_photos(t: SocialTables) -> DataFrame:
    """Photos whose author exists (all photo columns)."""
    return t.derived("photos", lambda: t.photos.join(user_keys(t), "user_id", "left_semi"))


def photo_keys(t: SocialTables, name: str = "photo_id") -> DataFrame:
    """Ids of existing photos as one column called ``name``."""
    return valid_photos(t).select(F.col("id").alias(name))


def photo_owners(t: SocialTables) -> DataFrame:
    """(photo_id, owner_id) of every existing photo."""
    return valid_photos(t).select(F.col("id").alias("photo_id"), F.col("user_id").alias("owner_id"))


def like_pairs(t: SocialTables, *, before=None) -> DataFrame:
    """Distinct (user_id, photo_id, created_at) likes by existing users.

    ``created_at`` is the earliest non-null time of the pair. Photos are not
    checked here. ``before`` drops rows at or after that time before the
    de-duplication; a later row can never be the earliest one, so counts of
    earliest times below ``before`` are unchanged.
    """
    def build() -> DataFrame:
        likes = t.likes
        if before is not None:
            likes = likes.filter(F.col("created_at") < F.lit(before))
        hot = t.hot_keys("likes", "user_id")
        return (split_join(deal(likes, "user_id", hot), user_keys(t), "user_id", "left_semi", hot)
                .groupBy("user_id", "photo_id")
                .agg(F.min("created_at").alias("created_at")))
    return t.derived(f"like_pairs:{before}", build)


def valid_likes(t: SocialTables, *, before=None) -> DataFrame:
    """Distinct likes of existing photos by existing users."""
    return t.derived(f"valid_likes:{before}",
                     lambda: split_join(like_pairs(t, before=before), photo_keys(t),
                                        "photo_id", "left_semi",
                                        t.hot_keys("likes", "photo_id")))


def likes_with_owner(t: SocialTables) -> DataFrame:
    """Valid likes with the photo's author as ``owner_id``."""
    return t.derived("likes_with_owner",
                     lambda: split_join(like_pairs(t), photo_owners(t), "photo_id", "inner",
                                        t.hot_keys("likes", "photo_id")))


def comment_rows(t: SocialTables, *, since=None, before=None) -> DataFrame:
    """One row per comment id written by an existing user.

    Rows sharing an id are exact copies, so grouping by (user_id, id,
    photo_id) is a distinct over ids; it runs on the user-id partitioning of
    the semi join without another shuffle, and the carried columns are
    dropped from the scan when a plan does not use them. ``since`` and
    ``before`` keep comments timed in [since, before) and reach the scan.
    """
    def build() -> DataFrame:
        comments = t.comments
        if since is not None:
            comments = comments.filter(F.col("created_at") >= F.lit(since))
        if before is not None:
            comments = comments.filter(F.col("created_at") < F.lit(before))
        hot = t.hot_keys("comments", "user_id")
        return (split_join(deal(comments, "user_id", hot), user_keys(t), "user_id", "left_semi", hot)
                .groupBy("user_id", "id", "photo_id").agg(F.min("created_at").alias("created_at"))
                .select("id", "user_id", "photo_id", "created_at"))
    return t.derived(f"comment_rows:{since}:{before}", build)


def valid_comments(t: SocialTables, *, since=None, before=None) -> DataFrame:
    """Comments (one per id) on existing photos by existing users."""
    return t.derived(f"valid_comments:{since}:{before}",
                     lambda: split_join(comment_rows(t, since=since, before=before), photo_keys(t),
                                        "photo_id", "left_semi",
                                        t.hot_keys("comments", "photo_id")))


def valid_follows(t: SocialTables) -> DataFrame:
    """Distinct (follower_id, followee_id, created_at) edges between existing users.

    ``created_at`` is the earliest non-null time of the edge. Self-follows
    are kept. The followee check uses the hot key split: a few celebrity
    accounts receive a large share of all follows.
    """
    def build() -> DataFrame:
        hot = t.hot_keys("follows", "follower_id")
        edges = (split_join(deal(t.follows, "follower_id", hot), user_keys(t, "follower_id"), "follower_id", "left_semi", hot)
                 .groupBy("follower_id", "followee_id")
                 .agg(F.min("created_at").alias("created_at")))
        return split_join(edges, user_keys(t, "followee_id"), "followee_id", "left_semi",
                          t.hot_keys("follows", "followee_id"))
    return t.derived("follows", build)


def tag_pairs(t: SocialTables) -> DataFrame:
    """Distinct (photo_id, tag_id) pairs naming an existing photo and tag."""
    def build() -> DataFrame:
        tag_ids = t.tags.select(F.col("id").alias("tag_id"))
        return (t.photo_tags.join(tag_ids, "tag_id", "left_semi")
                .join(photo_keys(t), "photo_id", "left_semi")
                .distinct())
    return t.derived("tag_pairs", build)
