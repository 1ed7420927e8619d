"""Labels derived from export file names.

Export files are named ``<prefix>_us_<Category>_v1_<NN>.tsv``. The category in
the name uses underscores (``Pet_Products``) where the rows' own
``product_category`` uses spaces. Jobs that rank or analyse one file at a time
take their category label from the name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker that a file is a review export.
REVIEW_FILE_MARKER = "amazon"

# Greedy match: the text between the first "_us_" and the last "_v1_".
_CATEGORY_PATTERN = r"_us_(.*)_v1_"

# Label used for corpora whose file name carries no category.
ALL_LABEL = "ALL"


def has_marker(file_name: Column | str, marker: str = REVIEW_FILE_MARKER) -> Column:
    """True when the file name contains the review-export marker (case-sensitive)."""
    return F.col(file_name).contains(marker) if isinstance(file_name, str) else file_name.contains(marker)


def file_category(file_name: Column | str) -> Column:
    """Category named in a file name, or null when the name lacks ``_us_..._v1_``."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.when(name.rlike(_CATEGORY_PATTERN), F.regexp_extract(name, _CATEGORY_PATTERN, 1))


def corpus_label(file_name: Column | str) -> Column:
    """Label under which a file's keyword outputs are saved: its category, else ``ALL``."""
    return F.coalesce(file_category(file_name), F.lit(ALL_LABEL))


def name_to_row_category(label: Column) -> Column:
    """A file-name category written the way rows write it (underscores become spaces)."""
    return F.translate(label, "_", " ")
