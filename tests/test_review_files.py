"""Reading export lines: the typed reader's quote and null rules, the raw line reader, file labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revscope.operators.ranking import drop_incomplete
from revscope.plans import review_queries, review_sql
from revscope.sources.review_files import parse_matching_lines, parse_raw_lines, parse_typed_lines, scan_review_lines, scan_review_tsv
from tests.helpers import assert_matches_sql

HEADER = "\t".join(
    ["marketplace", "customer_id", "review_id", "product_id", "product_parent", "product_title", "product_category",
     "star_rating", "helpful_votes", "total_votes", "vine", "verified_purchase", "review_headline", "review_body",
     "review_date"]
)
VALID = ["US", "11", "R1", "B01", "900", "Lamp", "Home", "4", "1", "2", "N", "Y", "Nice", "Works well", "2014-05-06"]


def line(**changes) -> str:
    fields = list(VALID)
    names = HEADER.split("\t")
    for k, v in changes.items():
        fields[names.index(k)] = v
    return "\t".join(fields)


def typed(spark, lines, file_name="amazon_reviews_us_Home_v1_00.tsv"):
    rows = [(file_name, 1, HEADER)] + [(file_name, i + 2, text) for i, text in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    return parse_typed_lines(df).collect()


def test_valid_line_is_typed(spark):
    (row,) = typed(spark, [line()])
    assert row.star_rating == 4 and str(row.review_date) == "2014-05-06" and row.review_body == "Works well"


@pytest.mark.parametrize(
    "changes,column,expected",
    [
        ({"star_rating": "x"}, "star_rating", None),
        ({"star_rating": " 4"}, "star_rating", None),
        ({"star_rating": "9"}, "star_rating", 9),
        ({"star_rating": "+4"}, "star_rating", None),
        ({"helpful_votes": "-1"}, "helpful_votes", None),
        ({"total_votes": "\u0664"}, "total_votes", None),
        ({"review_headline": '"C:\\"'}, "review_date", None),
        ({"review_date": "zz"}, "review_date", None),
        ({"review_date": "05/06/2014"}, "review_date", None),
        ({"customer_id": ""}, "customer_id", None),
        ({"review_body": ""}, "review_body", None),
        ({"product_title": '"Quoted"'}, "product_title", "Quoted"),
        ({"product_title": '"Big" box'}, "product_title", '"Big" box'),
    ],
)
def test_dirty_fields(spark, changes, column, expected):
    (row,) = typed(spark, [line(**changes)])
    value = getattr(row, column)
    assert (str(value) if value is not None and column == "review_date" else value) == expected


def test_unclosed_quote_swallows_the_rest_of_the_line(spark):
    (row,) = typed(spark, [line(product_title='"12 inch')])
    assert row.product_title.startswith("12 inch\t") and row.star_rating is None and row.review_date is None


def test_cut_line_extra_field_blank_and_crlf(spark):
    cut = "\t".join(VALID[:6])
    rows = typed(spark, [cut, line() + "\textra", "", line() + "\r", HEADER])
    assert len(rows) == 4  # the empty line is skipped; the repeated header gives a row
    assert rows[0].product_title == "Lamp" and rows[0].product_category is None
    assert rows[1].review_date is not None and rows[2].review_date is not None
    assert rows[3].marketplace == "marketplace" and rows[3].star_rating is None


def test_only_one_carriage_return_is_cut(spark):
    rows = [("f.tsv", 2, line() + "\r\r"), ("f.tsv", 3, line() + "\r")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    assert [str(r.review_date) for r in parse_typed_lines(df).collect()] == ["None", "2014-05-06"]
    assert [r.star_rating for r in parse_raw_lines(df).collect()] == [4, 4]


def test_lines_are_parsed_once(spark):
    df = spark.createDataFrame([("f.tsv", 2, line())], "file_name string, line_no long, line string")
    plan = drop_incomplete(parse_typed_lines(df))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_csv") == 1


def test_lost_lines_name_their_fields(spark, scratch):
    rows = [("f.tsv", i, text) for i, text in enumerate([HEADER, line(), line(star_rating="x", customer_id="") + "\r", "", HEADER], 1)]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{scratch}/review_lines.parquet")
    got = review_queries.quarantined_review_lines(spark, scratch, f"{scratch}/lost").orderBy("line_no").collect()
    assert [(r.line_no, r.lost_fields) for r in got] == [(3, ["customer_id", "star_rating"]), (5, ["star_rating", "review_date"])]
    assert got[0].line.endswith("\r")


def test_schema_carries_descriptions(spark):
    rows = [("f.tsv", 1, HEADER), ("f.tsv", 2, line())]
    df = parse_typed_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    assert all(f.metadata.get("comment") for f in df.schema.fields)


def test_matching_files_only(spark):
    rows = [
        ("amazon_reviews_us_Pet_Products_v1_00.tsv", 1, HEADER),
        ("amazon_reviews_us_Pet_Products_v1_00.tsv", 2, line()),
        ("amazon_notes_07.tsv", 1, HEADER),
        ("amazon_notes_07.tsv", 2, line()),
        ("export_01.tsv", 1, HEADER),
        ("export_01.tsv", 2, line()),
    ]
    df = parse_matching_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    got = sorted((r.file_name, r.file_category) for r in df.collect())
    assert got == [("amazon_notes_07.tsv", None), ("amazon_reviews_us_Pet_Products_v1_00.tsv", "Pet_Products")]


def test_raw_line_reader(spark):
    rows = [
        ("f", 1, HEADER),
        ("f", 2, line()),
        ("f", 3, line() + "\textra"),
        ("f", 4, "\t".join(VALID[:6])),
        ("f", 5, ""),
        ("f", 6, "a\tb"),
        ("f", 7, HEADER),
        ("f", 8, line(star_rating="x", product_title='"odd')),
    ]
    df = parse_raw_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    got = {r.line_no: (r.review_id, r.star_rating, r.review_body) for r in df.collect()}
    assert got == {
        2: ("R1", 4, "Works well"),
        3: ("R1", 4, "2014-05-06"),
        4: ("R1", None, "900"),
        8: ("R1", None, "Works well"),
    }


def test_tsv_files_on_storage_match_the_line_parser(spark, scratch):
    text = "\n".join([HEADER, line(), line(product_title='"Quoted"', star_rating="x"), line(review_date="zz")]) + "\n"
    path = f"{scratch}/amazon_reviews_us_Home_v1_00.tsv"
    with open(path, "w") as fh:
        fh.write(text)
    from_files = scan_review_tsv(spark, scratch, name_glob="*amazon*").drop("file_name")
    from_lines = [r for r in typed(spark, text.splitlines()[1:])]
    assert sorted(map(repr, map(tuple, from_files.collect()))) == sorted(repr(tuple(r)[:-1]) for r in from_lines)


def test_carriage_returns_in_files_and_tables_give_the_same_rows(spark, scratch):
    lines = [line(review_body="one\rtwo") + "\r", line(review_headline='"a\r b"', review_date="2014-05-07"), "US\t1\tR2\r", "\r", "", line(review_body=" kept \\ ")]
    name = "amazon_reviews_us_Home_v1_00.tsv"
    with open(f"{scratch}/{name}", "w", newline="") as fh:
        fh.write("\n".join([HEADER + "\r", *lines]) + "\n")
    expected = typed(spark, lines, name)
    assert [r.review_body for r in expected] == ["one\rtwo", "Works well", None, " kept \\ "]
    assert sorted(map(repr, scan_review_tsv(spark, scratch).collect())) == sorted(map(repr, expected))
    raw = parse_raw_lines(scan_review_lines(spark, scratch)).select("review_id", "star_rating", "review_body")
    table = spark.createDataFrame([(x,) for x in [HEADER, *lines]], "line string")
    assert sorted(map(repr, raw.collect())) == sorted(map(repr, parse_raw_lines(table).collect()))


def test_load_review_files_saves_a_table(spark, sf001_dir, scratch):
    out = review_queries.load_review_files(spark, sf001_dir, output=f"{scratch}/reviews")
    lines = spark.read.parquet(f"{sf001_dir}/review_lines.parquet")
    expected = lines.where((F.col("line_no") != 1) & (F.regexp_replace("line", "\r$", "") != "")).count()
    assert out.count() == expected
    assert out.columns[-1] == "file_name" and len(out.columns) == 16


@pytest.mark.parametrize(
    "name,sql",
    [
        ("review_file_labels", review_sql.REVIEW_FILE_LABELS_SQL),
        ("parse_review_lines", review_sql.PARSE_REVIEW_LINES_SQL),
    ],
)
def test_file_reports_match_reference_sql(spark, odd_dir, name, sql):
    assert_matches_sql(getattr(review_queries, name)(spark, odd_dir), odd_dir, sql)
