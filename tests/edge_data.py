"""A five-user data set, made up for the tests, where as-written and corrected readings differ.

Users 1 and 3 hold the same handle in different case; user 4 is an old
account that never acted; user 5 is new. Photo 10 carries likes, comments
and two tags, so the multiplying joins of the as-written readings inflate its
counts. The odd rows - a repeated like, a replayed comment, a like of a
deleted photo, a follow from a missing user and a tag id with no tag -
must all be ignored.
"""

import datetime as dt

from engagekit import schemas
from engagekit.sources.dataset import SocialTables


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def edge_tables(spark) -> SocialTables:
    rows = {
        "users": [(1, "ann", ts("2020-01-01")), (2, "bob", ts("2020-01-01")),
                  (3, "Ann", ts("2020-01-01")), (4, "dee", ts("2020-01-01")),
                  (5, "eve", ts("2024-12-01"))],
        "photos": [(10, "u/10", 1, ts("2024-07-07 09:00")), (11, "u/11", 1, ts("2024-07-08 20:00")),
                   (12, "u/12", 2, ts("2024-12-01 09:00"))],
        "likes": [(2, 10, ts("2024-07-07 10:00")), (3, 10, ts("2024-07-31 23:59:59")),
                  (3, 11, ts("2024-08-01 00:00")),
                  (3, 10, ts("2024-09-01 00:00")),        # re-like: the earliest time counts
                  (4, 99, ts("2024-07-10 00:00"))],       # like of a deleted photo
        "comments": [(100, "nice", 3, 10, ts("2024-07-08")), (101, "wow", 3, 10, ts("2024-08-02")),
                     (102, "hm", 2, 10, None),
                     (100, "nice", 3, 10, ts("2024-07-08"))],  # replayed row
        "follows": [(1, 2, ts("2024-01-01")), (2, 1, ts("2024-01-02")), (1, 3, ts("2024-01-03")),
                    (3, 1, ts("2024-01-03")),
                    (77, 1, ts("2024-01-05"))],           # follower that does not exist
        "tags": [(1, "sun", None), (2, "sea", None), (3, "unused", None)],
        "photo_tags": [(10, 1), (10, 2), (11, 1), (11, 1), (11, 9)],
        "ad_campaigns": [],
        "user_interactions": [(1, 10, "Like"), (2, 10, "like"), (3, 10, " Like"),
                              (3, 11, "Líke"), (3, 11, "Share"), (3, 11, "Share")],
    }
    frames = {name: spark.createDataFrame(rows[name], schemas.SCHEMAS[name]) for name in rows}
    return SocialTables(spark, frames=frames)
