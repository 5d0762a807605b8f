"""Tests for association rules against a brute-force count of all triples."""

import random
from contextlib import nullcontext

import pytest

from reelwise.plans.recommendations import liked_together_rules
from reelwise.plans.recommendations_sql import ASSOCIATION_RULES
from tests.support import as_if_huge, assert_same_rows, run_sql, write_tables


@pytest.mark.parametrize("route", [nullcontext, as_if_huge])
def test_rules_match_sql_when_one_user_likes_every_movie(spark, tmp_path, route):
    rng = random.Random(6)
    likes = [
        (user, movie) for user in range(1, 31) for movie in rng.choices(range(45), k=35)
    ]
    likes += [(0, movie) for movie in range(60)]
    data_dir = write_tables(
        tmp_path, ratings=[*((*pair, 4.0) for pair in likes), (99, 1, 3.5)]
    )
    expected = run_sql(data_dir, ASSOCIATION_RULES)
    assert expected["first_id"] != expected["second_id"]
    with route(spark):
        assert_same_rows(liked_together_rules(spark, data_dir), expected)
