"""Tests for fitted models against direct solutions and held-out ratings."""

import numpy as np
import pandas as pd
import pytest
from reelwise.models.likes import predict_like_probabilities
from reelwise.models.styles import cluster_styles
from reelwise.plans import shared_sql as sql
from reelwise.sources.tables import read_table
from tests.odd_tables import make_patterned_tables
from tests.support import (
    assert_same_rows,
    rows_of,
    run_sql,
    create_dataframe,
    write_tables,
)

SCHEMA = "user_id bigint, movie_id bigint, rating double"


@pytest.fixture(scope="module")
def patterned_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("patterned"), **make_patterned_tables())


@pytest.fixture(params=["sample_dir", "patterned_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_ratings_as_pandas(data_dir: str, relation: str) -> pd.DataFrame:
    return run_sql(
        data_dir, f"SELECT user_id, movie_id, rating FROM {relation}"
    ).to_pandas()


def test_like_probability_is_one_when_all_labels_are_positive(spark):
    ratings = create_dataframe(spark, [(1, 1, 4.0), (2, 1, 5.0)], SCHEMA)
    assert_same_rows(
        predict_like_probabilities(ratings, ratings), [(1, 1, 1.0), (2, 1, 1.0)]
    )


def test_assigns_one_cluster_per_profile_when_fewer_profiles_than_clusters(spark):
    ratings = create_dataframe(
        spark, [(1, 1, 4.0), (2, 1, 4.5), (3, 1, 1.0), (3, 2, 5.0)], SCHEMA
    )
    clusters = cluster_styles(ratings).select("user_id", "cluster_id")
    assert_same_rows(clusters, [(1, 0), (2, 0), (3, 1)])
