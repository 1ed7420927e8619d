"""Reading review export files.

Two readers exist because the two families of jobs read exports differently:

* The ranking jobs read typed rows. Lines are parsed like a tab-separated
  CSV file with a header: quoted fields lose their quotes, a field that opens
  a quote and never closes it swallows the rest of its line, and fields that
  fail to parse (``x`` or `` 4`` as a rating, ``zz`` as a date) become null.
  :func:`parse_typed_lines` applies exactly these rules to lines that are
  already in a table, and :func:`scan_review_tsv` to files on storage.
* The keyword jobs read raw lines (:func:`parse_raw_lines`): quotes are
  ignored, header lines are dropped wherever they occur, and only the review
  id, rating and body are taken, by position.

Both readers are narrow transformations: no shuffle, no Python workers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revscope.functions.labels import REVIEW_FILE_MARKER, file_category
from revscope.sources.schema import LOADED_REVIEW_SCHEMA, REVIEW_COLUMNS, REVIEW_SCHEMA

# Options of the tab-separated export format, shared by the file scan and the line parser.
TSV_OPTIONS = {
    "sep": "\t",
    "dateFormat": "yyyy-MM-dd",
    "mode": "PERMISSIVE",
}

# The fixed schema with whole numbers still as text, so that only plain digits are taken for numbers.
_NUMBERS = [f.name for f in REVIEW_SCHEMA.fields if f.dataType == T.IntegerType()]
_TEXT_SCHEMA = T.StructType([T.StructField(f.name, T.StringType() if f.name in _NUMBERS else f.dataType) for f in REVIEW_SCHEMA.fields])
_TEXT_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in _TEXT_SCHEMA.fields)

# Three control characters in a row, which no export file holds.
_NO_SEPARATOR = "\x01\x02\x03"

# A header line starts with the name of the first column.
HEADER_PREFIX = "marketplace"


def strip_carriage_return(line: Column) -> Column:
    """The line without a trailing carriage return left by CRLF line ends."""
    return F.regexp_replace(line, r"\r\z", "")


def plain_number(text: Column) -> Column:
    """A whole number written with the digits 0 to 9 only, else null."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))


def parse_typed_lines(
    lines: DataFrame,
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    line_col: str = "line",
    keep: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Typed review rows from the lines of export files.

    ``lines`` holds one row per physical line: the file it belongs to, its
    1-based position and its text. Line 1 of every file is the header and is
    skipped; empty lines are skipped; every other line (a repeated header
    included) yields one row of the fixed 15-column schema plus ``file_name``.
    Missing and empty fields are null and extra fields are ignored. Columns of
    ``lines`` named in ``keep`` stay. ``options`` change how a line is parsed (``quote=""`` ignores quotes).
    """
    text = strip_carriage_return(F.col(line_col))
    # Unpacking through a generator keeps filters on the fields above the parser, so each line is parsed once.
    parsed = F.inline(F.array(F.from_csv(text, _TEXT_DDL, {**TSV_OPTIONS, **options})))
    typed = lines.where((F.col(line_no_col) != 1) & (text != "")).select(F.col(file_col).alias("file_name"), *keep, parsed)
    return apply_review_schema(typed.select(*map(review_field, REVIEW_COLUMNS), "file_name", *keep))


def review_field(name: str) -> Column:
    """A parsed field in its final type."""
    return plain_number(F.col(name)).alias(name) if name in _NUMBERS else F.col(name)


def apply_review_schema(df: DataFrame) -> DataFrame:
    """Attach the column descriptions of the fixed schema to a typed review frame."""
    fields = {f.name: f for f in LOADED_REVIEW_SCHEMA.fields}
    return df.select(
        *[
            F.col(c).alias(c, metadata=fields[c].metadata) if c in fields else F.col(c)
            for c in df.columns
        ]
    )


def parse_matching_lines(lines: DataFrame, marker: str = REVIEW_FILE_MARKER) -> DataFrame:
    """Typed rows of only those files whose name contains ``marker``, tagged with the name's category.

    The name test is a plain column predicate, so it is pushed into the scan
    of a Parquet line table and rows of other files are never read.
    """
    matching = lines.where(F.col("file_name").contains(marker))
    return parse_typed_lines(matching).withColumn("file_category", file_category("file_name"))


def scan_review_tsv(spark: SparkSession, path: str | list[str], name_glob: str | None = None, **options: str) -> DataFrame:
    """Typed review rows straight from tab-separated export files on storage.

    Files are cut into lines at line feeds only and each line is parsed as :func:`parse_typed_lines`
    does, so a file gives the same rows as a table of its lines. Each file's first line is its header. ``name_glob`` (for example
    ``*amazon*``) restricts the scan to matching file names, so other files are
    never opened. The base name of each row's file is kept as ``file_name``.
    Further ``options`` change how a line is parsed.
    """
    # Without a separator or quotes that occur in the files, every line but the header is one field.
    whole_lines = {"header": "true", "lineSep": "\n", "sep": _NO_SEPARATOR, "quote": "", "maxCharsPerColumn": "-1"}
    reader = spark.read.schema("line string").options(**whole_lines)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    lines = reader.csv(path).select(F.col("_metadata.file_name").alias("file_name"), F.lit(2).alias("line_no"), "line")
    return parse_typed_lines(lines, **options)


def scan_review_lines(spark: SparkSession, path: str | list[str], name_glob: str | None = None) -> DataFrame:
    """Raw lines of export files on storage as ``(file_name, line_no, line)``, quotes untouched.

    Large files are read in parts side by side, so ``line_no`` tells lines apart and rises within
    each part but is not the line's position in the file.
    """
    reader = spark.read
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    df = reader.option("lineSep", "\n").text(path)
    name = F.col("_metadata.file_name").alias("file_name")
    return df.select(name, F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def parse_raw_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The keyword jobs' line reader: review id, rating and body taken by position.

    Drops every line that starts with the header's first column name, wherever
    it occurs, and every line with fewer than three tab-separated fields (empty
    lines included). Quotes are not interpreted. ``review_id`` is the third
    field, ``star_rating`` the eighth when it is plain digits (else null) and
    ``review_body`` the second-to-last field, so a line with an extra trailing
    field yields its date as the body. Other columns of ``lines`` are kept.
    """
    text = strip_carriage_return(F.col(line_col))
    fields = F.split(text, "\t", -1)
    keep = [c for c in lines.columns if c != line_col]
    parsed = lines.select(*keep, text.alias("_text"), fields.alias("_fields"))
    parsed = parsed.where(~F.col("_text").startswith(HEADER_PREFIX) & (F.size("_fields") >= 3))
    return parsed.select(
        *keep,
        F.get(F.col("_fields"), 2).alias("review_id"),
        plain_number(F.get(F.col("_fields"), 7)).alias("star_rating"),
        F.element_at(F.col("_fields"), -2).alias("review_body"),
    )
