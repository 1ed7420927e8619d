"""The fixed review schema and the column groups the jobs rely on.

Review exports carry fifteen tab-separated fields in a fixed order. Every
field is nullable because a failed parse leaves a null. Each field carries a
human-readable description under the ``comment`` metadata key, which Spark
shows in ``DESCRIBE`` output and keeps when the rows are saved as a table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field name, Spark type and description of the fifteen export fields, in file order.
REVIEW_FIELDS = [
    ("marketplace", T.StringType(), "Two-letter country code of the marketplace"),
    ("customer_id", T.StringType(), "Identifier of the review's author"),
    ("review_id", T.StringType(), "Identifier of the review; not guaranteed unique"),
    ("product_id", T.StringType(), "Identifier of the product listing"),
    ("product_parent", T.StringType(), "Identifier grouping the listings of one product"),
    ("product_title", T.StringType(), "Title of the product"),
    ("product_category", T.StringType(), "Broad category of the product as written in the row"),
    ("star_rating", T.IntegerType(), "Stars given, meant to be 1 to 5"),
    ("helpful_votes", T.IntegerType(), "Helpful votes the review received"),
    ("total_votes", T.IntegerType(), "All votes the review received"),
    ("vine", T.StringType(), "Y if written in the review programme, else N"),
    ("verified_purchase", T.StringType(), "Y if the purchase was verified, else N"),
    ("review_headline", T.StringType(), "Title of the review"),
    ("review_body", T.StringType(), "Text of the review"),
    ("review_date", T.DateType(), "Day the review was written"),
]

REVIEW_COLUMNS = [name for name, _, _ in REVIEW_FIELDS]

REVIEW_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True, metadata={"comment": text}) for name, dtype, text in REVIEW_FIELDS]
)

FILE_NAME_FIELD = T.StructField(
    "file_name", T.StringType(), True, metadata={"comment": "Base name of the export file the row came from"}
)
INGESTED_AT_FIELD = T.StructField(
    "ingested_at", T.TimestampType(), True, metadata={"comment": "When the row was received"}
)

# Typed rows of one export file, tagged with the file they came from.
LOADED_REVIEW_SCHEMA = T.StructType(list(REVIEW_SCHEMA.fields) + [FILE_NAME_FIELD])

# Columns that must all be present for the global-prior rankings.
COMPLETE_COLUMNS = [
    "customer_id",
    "review_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "review_date",
]

# Columns that must be present for the per-file ranking.
RANKABLE_COLUMNS = ["product_parent", "product_title", "star_rating"]

# The product key of the category rankings; the title is part of it.
PRODUCT_KEY = ["product_parent", "product_category", "product_title"]

# Output columns of every ranking variant, in order.
WINNER_COLUMNS = [
    "product_category",
    "product_parent",
    "product_title",
    "bayes_rating",
    "avg_rating",
    "n_ratings",
]

WINNER_SCHEMA = T.StructType(
    [
        T.StructField("product_category", T.StringType()),
        T.StructField("product_parent", T.StringType()),
        T.StructField("product_title", T.StringType()),
        T.StructField("bayes_rating", T.DoubleType()),
        T.StructField("avg_rating", T.DoubleType()),
        T.StructField("n_ratings", T.LongType()),
    ]
)
