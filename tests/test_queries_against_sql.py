"""Compare queries with their reference SQL on sample, edge-case, dirty and empty tables."""

import pytest

from tests.support import (
    QUERIES,
    as_if_huge,
    assert_matches_sql,
    compiling,
    run_queries,
    get_reference_sql,
    write_tables,
)

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not get_reference_sql(name)]


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir):
    return run_queries(spark, sample_dir, QUERIES_WITH_SQL)


@pytest.fixture(scope="module")
def on_odd(spark, odd_dir):
    with as_if_huge(spark):
        return run_queries(spark, odd_dir, QUERIES_WITH_SQL)


@pytest.fixture(scope="module")
def on_dirty(spark, dirty_dir):
    with compiling(spark):
        return run_queries(spark, dirty_dir, QUERIES_WITH_SQL)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def on_empty(spark, empty_dir):
    return run_queries(spark, empty_dir, QUERIES)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sample_tables(name, on_sample, sample_dir):
    assert_matches_sql(on_sample[name].result(), name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_edge_case_tables_with_large_table_code_paths(name, on_odd, odd_dir):
    assert on_odd[name].result().num_rows > 0
    assert_matches_sql(on_odd[name].result(), name, odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_dirty_tables_with_codegen(name, on_dirty, dirty_dir):
    assert_matches_sql(on_dirty[name].result(), name, dirty_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_empty_tables(name, on_empty, empty_dir):
    assert_matches_sql(on_empty[name].result(), name, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_approximate_queries_and_fitted_models_handle_empty_tables(name, on_empty):
    expected = [{"n_test": 0, "mae": None}] if name == "approx_cosine_mae" else []
    assert on_empty[name].result().to_pylist() == expected
