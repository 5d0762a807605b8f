"""End-to-end tests that run the jobs on text files through the CLI."""

import json
from pathlib import Path

import pytest

from reelwise.cli import main
from tests.support import assert_matches_sql, assert_same_rows

# The titles and malformed lines are synthetic.
TRAIN_TEXT = (
    "1\t1\t5\t881250949\n1\t2\t1\n 2 \t1\t 4 \r\n2\t2\t2\n2\t3\t3\n"
    "3\t1\t3\n3\t3\t3\n4\t4\t2\n4\t1\t4\n"
)
TEST_TEXT = "1\t3\t4\n1\t4\t2\n3\t2\t1\n2\t9\t5\n8\t1\t4\nx\t1\t1\n"
PERSONAL_RATINGS_CSV = (
    "1,Lantern (1995),5\n2,Harbour, The (1996),1\n3,Quarry, A,\n4,Meadow\n3,Retitled,\n"
)


@pytest.fixture
def files(spark, tmp_path) -> Path:
    for name, text in {
        "train.tsv": TRAIN_TEXT,
        "test.tsv": TEST_TEXT,
        "personal.csv": PERSONAL_RATINGS_CSV,
    }.items():
        (tmp_path / name).write_text(text)
    return tmp_path


def run(base_dir: Path, command: str) -> int:
    """Run a CLI command, expanding each ``@name`` to a path under ``base_dir``."""
    return main(command.replace("@", f"{base_dir}/").split())


def read_json_lines(folder: Path) -> list[dict]:
    parts = folder.glob("part-*")
    return [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]


def test_rerun_overwrites_statistics_report(files):
    assert run(files, "rating-statistics --ratings @test.tsv --report @out.json") == 0
    assert run(files, "rating-statistics --ratings @train.tsv --report @out.json") == 0
    report = json.loads((files / "out.json").read_text())
    assert report["global_mean"] == 3
    assert report["means"]["movie"] == {
        "n_ids": 4,
        "min_mean": 1.5,
        "max_mean": 4,
        "avg_mean": 2.625,
        "ratio_close": 0.25,
        "all_close": False,
    }


def test_quarantines_malformed_lines_and_scores_valid_rows(spark, files):
    command = "mean-predictors --train @train.tsv --test @test.tsv --report @out.json"
    assert (
        run(files, f"{command} --quarantine @held --expect-lines train=9 test=6") == 0
    )
    methods = json.loads((files / "out.json").read_text())["methods"]
    assert methods["baseline"] == {"n_test": 5, "n_predicted": 4, "mae": 0.875}
    quarantined_df = spark.read.parquet(f"{files}/held/test").select("line", "status")
    assert_same_rows(quarantined_df, [("x\t1\t1", "bad_id")])


@pytest.mark.parametrize(
    ("check", "complaint"),
    [("--strict", "1 malformed lines"), ("--expect-lines ratings=5", "6 lines, not 5")],
)
def test_failed_validation_aborts_before_writing_report(
    files, capsys, check, complaint
):
    assert (
        run(files, f"rating-statistics --ratings @test.tsv --report @out.json {check}")
        == 1
    )
    assert complaint in capsys.readouterr().err
    assert not (files / "out.json").exists()


def test_similarity_report(files):
    run(
        files,
        "similarity-evaluation --train @train.tsv --test @test.tsv --report @out.json",
    )
    report = json.loads((files / "out.json").read_text())
    assert report["cosine"] == pytest.approx({"mae": 1.0, "minus_baseline": 0.2331})
    assert (report["n_similarities"], report["overlap"]["max"]) == (10, 3)


def test_knn_report_accepts_custom_k_values_and_baseline(files):
    command = "knn-evaluation --train @train.tsv --test @test.tsv --report @out.json"
    run(files, f"{command} --k 1 2 3 --baseline-mae 1.1")
    report = json.loads((files / "out.json").read_text())
    assert [metrics["mae"] for metrics in report["neighbourhoods"].values()] == [
        1.2,
        1.0,
        1.0,
    ]
    assert report["lowest_better_k"] == 2


def test_printed_report_includes_margin_of_lowest_k_beating_baseline(files, capsys):
    run(
        files,
        "knn-evaluation --train @train.tsv --test @test.tsv --k 1 2 --baseline-mae 1.1",
    )
    report = json.loads(capsys.readouterr().out)
    assert report["lowest_better_minus_baseline"] == pytest.approx(-0.1)


def test_personal_files_without_owners_get_distinct_user_ids(files, capsys):
    (files / "sent").mkdir()
    other_csv = "4,Meadow,5\n3,Quarry,1\n1,Lantern,\n"
    for name, text in {
        "ash.csv": PERSONAL_RATINGS_CSV,
        "birch.csv": other_csv,
        "5.csv": other_csv,
    }.items():
        (files / "sent" / name).write_text(text)
    run(files, "baseline-recommendations --ratings @train.tsv --personal @sent")
    records = json.loads(capsys.readouterr().out)
    movies_by_user = {
        record["user_id"]: {movie["movie_id"] for movie in record["movies"]}
        for record in records
    }
    assert movies_by_user == {5: {1}, 6: {3, 4}, 7: {1}}


def test_personal_file_without_owner_gets_next_available_user_id(files):
    command = "baseline-recommendations --ratings @train.tsv --personal @personal.csv"
    run(files, f"{command} --report @out")
    (baseline,) = [
        record
        for record in read_json_lines(files / "out")
        if record["variant"] == "baseline"
    ]
    assert baseline["user_id"] == 5
    assert baseline["movies"] == [
        {"rank": 1, "movie_id": 3, "title": "Quarry, A", "prediction": 3.0},
        {"rank": 2, "movie_id": 4, "title": "Meadow", "prediction": 2.0},
    ]


def test_user_id_is_parsed_from_personal_file_name(files):
    (files / "1207.csv").write_text(PERSONAL_RATINGS_CSV)
    command = (
        "knn-recommendations --ratings @train.tsv --personal @1207.csv --report @out"
    )
    run(files, f"{command} --top 1")
    records = read_json_lines(files / "out")
    recommendation_counts = [
        (record["user_id"], record["k"], len(record["movies"])) for record in records
    ]
    assert sorted(recommendation_counts) == [(1207, 30, 1), (1207, 300, 1)]


def test_query_output_is_written_as_parquet(spark, files, sample_dir):
    assert run(files, f"query user_means --data {sample_dir} --output @means") == 0
    assert_matches_sql(spark.read.parquet(f"{files}/means"), "user_means", sample_dir)


def test_does_not_overwrite_folder_with_unrelated_files(files, sample_dir):
    with pytest.raises(FileExistsError):
        run(files, f"query user_means --data {sample_dir} --output {files}")
    assert (files / "test.tsv").read_text() == TEST_TEXT


def test_rejects_expected_line_count_for_unknown_input(files):
    with pytest.raises(SystemExit):
        run(files, "rating-statistics --ratings @train.tsv --expect-lines trian=9")
