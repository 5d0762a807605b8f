"""Tests for URL rules and the URL classifier. All URLs and labels are synthetic."""

import pytest
from pyspark.sql import functions as F

from reelwise.llm.urls import Rule, UrlClassifier, classify_urls
from tests.llm.corpora import TextGenerator, to_row_counts, table

COLUMNS = "page_id url"
RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/")]


def make_labelled_pages(spark, rows: list[tuple]):
    return table(spark, rows, COLUMNS).withColumn("blocked", F.col("page_id") == 1)


def generate_urls(seed: int) -> list[tuple]:
    generator = TextGenerator(seed)
    spam_terms = [
        generator.random.choice(["casino", "pills", "jackpot"]) for _ in range(100)
    ]
    rows = [
        (1, f"http://{generator.word()}-{term}.example/{generator.word()}")
        for term in spam_terms[:50]
    ]
    rows += [
        (1, f"http://{generator.word()}.example/{term}/{generator.word()}")
        for term in spam_terms[50:]
    ]
    return rows + [
        (0, f"http://{generator.word()}.example/{generator.word()}") for _ in range(400)
    ]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.NET/en/X?q=/#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://É.planet/\n/": ("É.planet", "/\n/", None, "allow"),
        "http://a.net?next=http://b.net/": ("a.net", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = classify_urls(
        table(spark, enumerate(cases), COLUMNS), UrlClassifier(None), RULES
    )
    assert [row[1:5] for row in result.orderBy("page_id").collect()] == list(
        cases.values()
    )


def test_classifies_held_out_urls(spark):
    edge_cases = [
        (None, "http://unlabelled.example/"),
        (0, None),
        (0, "http://a.example/" + "é" * 10**5),
    ]
    classifier = UrlClassifier.fit(
        make_labelled_pages(spark, generate_urls(1) + edge_cases)
    )
    pages = table(spark, generate_urls(2) + edge_cases * 2, COLUMNS)
    verdicts = to_row_counts(classify_urls(pages, classifier), "page_id", "verdict")
    assert verdicts.total() == 506
    assert verdicts[1, "block"] >= 97 and verdicts[0, "block"] <= 4
    assert classify_urls(table(spark, [], COLUMNS), classifier).count() == 0


@pytest.mark.parametrize("rows, verdict", [([], "allow"), ([(1, "x://y")], "block")])
def test_handles_fewer_than_two_classes(spark, rows, verdict):
    classifier = UrlClassifier.fit(make_labelled_pages(spark, rows))
    assert (
        classify_urls(table(spark, [(5, "x://z")], COLUMNS), classifier).first().verdict
        == verdict
    )
