"""Declared schemas and constraints of the nine social tables.

Ids and counters are 64-bit (32-bit ids run out at scale), times are
TIMESTAMP_NTZ wall-clock values and money is DECIMAL(10,2). The constraint
lists below drive the data-quality jobs in ``operators.quality``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _TS = T.LongType(), T.StringType(), T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


USERS = _schema(("id", _L, False), ("username", _S, False), ("created_at", _TS, True))
PHOTOS = _schema(("id", _L, False), ("image_url", _S, False), ("user_id", _L, False),
                 ("created_dat", _TS, True))
COMMENTS = _schema(("id", _L, False), ("comment_text", _S, False), ("user_id", _L, False),
                   ("photo_id", _L, False), ("created_at", _TS, True))
LIKES = _schema(("user_id", _L, False), ("photo_id", _L, False), ("created_at", _TS, True))
FOLLOWS = _schema(("follower_id", _L, False), ("followee_id", _L, False),
                  ("created_at", _TS, True))
TAGS = _schema(("id", _L, False), ("tag_name", _S, False), ("created_at", _TS, True))
PHOTO_TAGS = _schema(("photo_id", _L, False), ("tag_id", _L, False))
AD_CAMPAIGNS = _schema(("campaign_id", _S, False), ("audience_segment", _S, False),
                       ("ad_format", _S, False), ("impressions", _L, False),
                       ("clicks", _L, False), ("conversions", _L, False),
                       ("spend", _MONEY, False), ("revenue", _MONEY, True))
USER_INTERACTIONS = _schema(("user_id", _L, False), ("photo_id", _L, False),
                            ("Engagement_Type", _S, False))

# Table name -> declared schema, in the order the source database loads them.
SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "photos": PHOTOS,
    "follows": FOLLOWS,
    "comments": COMMENTS,
    "likes": LIKES,
    "tags": TAGS,
    "photo_tags": PHOTO_TAGS,
    "ad_campaigns": AD_CAMPAIGNS,
    "user_interactions": USER_INTERACTIONS,
}
TABLE_NAMES = tuple(SCHEMAS)

# Character limits of the VARCHAR columns (Unicode code points).
MAX_LENGTH: dict[tuple[str, str], int] = {
    ("users", "username"): 255,
    ("photos", "image_url"): 355,
    ("comments", "comment_text"): 255,
    ("tags", "tag_name"): 255,
    ("ad_campaigns", "campaign_id"): 50,
    ("ad_campaigns", "audience_segment"): 50,
    ("ad_campaigns", "ad_format"): 50,
    ("user_interactions", "Engagement_Type"): 50,
}

# Counters declared as 32-bit INT in the source schema.
INT32_COLUMNS: dict[str, tuple[str, ...]] = {
    "ad_campaigns": ("impressions", "clicks", "conversions"),
}
INT32_MIN, INT32_MAX = -2147483648, 2147483647

# Columns allowed to be null; every other column is required.
NULLABLE: dict[str, tuple[str, ...]] = {
    name: tuple(f.name for f in schema.fields if f.nullable) for name, schema in SCHEMAS.items()
}

# Primary and unique keys: (constraint name, table, key columns).
KEYS: list[tuple[str, str, tuple[str, ...]]] = [
    ("users.pk", "users", ("id",)),
    ("photos.pk", "photos", ("id",)),
    ("comments.pk", "comments", ("id",)),
    ("likes.pk", "likes", ("user_id", "photo_id")),
    ("follows.pk", "follows", ("follower_id", "followee_id")),
    ("tags.pk", "tags", ("id",)),
    ("tags.tag_name", "tags", ("tag_name",)),
    ("photo_tags.pk", "photo_tags", ("photo_id", "tag_id")),
    ("ad_campaigns.pk", "ad_campaigns", ("campaign_id",)),
]

# Foreign keys: (table, column, parent table). Parents are keyed by ``id``.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("photos", "user_id", "users"),
    ("comments", "user_id", "users"),
    ("comments", "photo_id", "photos"),
    ("likes", "user_id", "users"),
    ("likes", "photo_id", "photos"),
    ("follows", "follower_id", "users"),
    ("follows", "followee_id", "users"),
    ("photo_tags", "photo_id", "photos"),
    ("photo_tags", "tag_id", "tags"),
]

# Time column of each table, used to pick the earliest of rows sharing a key.
TIME_COLUMN: dict[str, str | None] = {
    "users": "created_at", "photos": "created_dat", "follows": "created_at",
    "comments": "created_at", "likes": "created_at", "tags": "created_at",
    "photo_tags": None, "ad_campaigns": None, "user_interactions": None,
}
