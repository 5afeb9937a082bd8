"""Social-engagement analytics on Spark.

The package answers questions about a photo-sharing service (accounts, photos,
likes, comments, follows, hashtags, ad campaigns and an interaction log) with
DataFrame plans that Catalyst optimises and that stay balanced when a few
photos or accounts draw most of the activity.

Layout:

* ``sources``    - opening, conforming and writing the tables
* ``functions``  - column expressions shared by the analyses
* ``operators``  - reusable relational building blocks (cleaning, counts,
                   skew-safe joins, global rank, dense ids, data quality)
* ``plans``      - the analyses themselves, one function per question
* ``streaming``  - incremental versions of per-photo and hourly counts
"""

from engagekit.sources.dataset import SocialTables, dataset_job

__all__ = ["SocialTables", "dataset_job"]
