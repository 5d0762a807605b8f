"""Tests for input line parsing. All titles and malformed lines are synthetic."""

from reelwise.sources.personal_files import parse_personal_lines, read_personal_lines
from reelwise.sources.rating_files import parse_rating_lines
from tests.support import assert_same_rows, create_dataframe

RATING_LINE_CASES = {
    "1\t2\t3\t881250949": ("ok", 1, 2, 3.0),
    " 4 \t005\t 4.50 \r": ("ok", 4, 5, 4.5),
    "\x011\t2\t5\x00\t\t\tfree text": ("ok", 1, 2, 5.0),
    f"{10**18 - 1}\t2\t1": ("ok", 10**18 - 1, 2, 1.0),
    "": ("too_few_fields",),
    "1,2,3": ("too_few_fields",),
    "\t\t": ("bad_id",),
    f"{10**18}\t2\t3": ("bad_id",),
    '"1"\t2\t3': ("bad_id",),
    "1 \t2\t3": ("bad_id",),
    "1 \t2\t3": ("bad_id",),
    "1\t2\t": ("bad_rating",),
    "1\t2\t4e0": ("bad_rating",),
    "1\t2\t-1": ("bad_rating",),
    "1\t2\t0.99": ("off_scale",),
    "1\t2\t" + "9" * 400: ("off_scale",),
}

PERSONAL_LINE_CASES = {
    "1,Lantern (1995),5": ("rated", 1, "Lantern (1995)", 5.0),
    "12,Harbour, The (1995),4.5": ("rated", 12, "Harbour, The (1995)", 4.5),
    "12,Harbour, The (1995),": ("unrated", 12, "Harbour, The (1995)"),
    "12,Harbour, The (1995)": ("unrated", 12, "Harbour, The (1995)"),
    ' 03 , "Ünï, 🎬" , \r': ("unrated", 3, '"Ünï, 🎬"'),
    "4,Meadow,good": ("unrated", 4, "Meadow,good"),
    "5,3": ("unrated", 5, "3"),
    "6,": ("unrated", 6, ""),
    "7,,2": ("rated", 7, "", 2.0),
    "8": ("malformed",),
    "9;Quarry, A;4": ("malformed",),
    "10,Odyssey, 2001": ("malformed",),
}


def assert_parsed(spark, parse, cases: dict[str, tuple]) -> None:
    parsed = parse(create_dataframe(spark, [(line,) for line in cases], "line string"))
    expected = [(line, *values, None, None, None)[:5] for line, values in cases.items()]
    assert_same_rows(parsed, expected)


def test_parse_rating_lines(spark):
    assert_parsed(spark, parse_rating_lines, RATING_LINE_CASES)


def test_parse_personal_lines(spark):
    assert_parsed(spark, parse_personal_lines, PERSONAL_LINE_CASES)


def test_line_ids_preserve_file_order_across_input_splits(spark, tmp_path):
    lines = [f"{movie},Film," for movie in range(300)]
    (tmp_path / "77.csv").write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 500)
    try:
        rows = read_personal_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(row.user_id, row.line) for row in rows] == [(77, line) for line in lines]
