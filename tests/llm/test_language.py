"""Test language identification on held-out texts."""

import zlib

import pytest

from reelwise.llm import queries
from reelwise.llm.language import LanguageModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    to_row_counts,
    stored,
    table,
)

COLUMNS = "doc_id text lang"
# Both languages are synthetic.
SYLLABLES = {"aa": "ka lo mi ner tu", "bb": "sché vö brz ing qua"}


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (n, TextGenerator(n, SYLLABLES[lang]).text(80), lang)
        for lang in SYLLABLES
        for n in range(40)
    ]
    invalid_rows = [
        (1, None, "cc"),
        (2, "1 2 3", "dd"),
        (3, "words without a label", None),
    ]
    return LanguageModel.fit(table(spark, rows + rows[:5] + invalid_rows, COLUMNS))


def test_classifies_known_languages_and_marks_others_undetermined(spark, model):
    aa_gen, bb_gen = (TextGenerator(99, syllables) for syllables in SYLLABLES.values())
    texts = [
        aa_gen.text(30),
        bb_gen.text(30).upper(),
        f"{aa_gen.text(50)} {bb_gen.text(150_000)}",
    ]
    texts += ["漢字", "12 + 34!", "", None]
    result = model.predict(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert list(model.dictionaries) == ["aa", "bb"]
    assert [row.lang for row in result[:2]] == ["aa", "bb"]
    assert result[2].closest_lang == "bb"
    assert tuple(result[3]) == (3, "und", "aa", 0, 0.5)
    assert {tuple(row)[1:] for row in result[4:]} == {("und", "und", 0, 0)}


def test_every_edge_case_row_gets_a_prediction(spark, model):
    result = model.predict(table(spark, EDGE_CASE_TEXTS)).collect()
    assert len(result) == len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in result
    )
    assert model.predict(table(spark, [])).count() == 0


def test_untrained_model_predicts_undetermined(spark):
    untrained = LanguageModel.fit(table(spark, [], COLUMNS))
    assert to_row_counts(
        untrained.predict(table(spark, [(1, "text")])), "lang", "score"
    ) == {("und", 0): 1}


def test_fit_rejects_too_many_languages(spark):
    training_df = table(spark, [(n, "text", f"lang{n}") for n in range(3)], COLUMNS)
    with pytest.raises(ValueError, match="3 languages"):
        LanguageModel.fit(training_df, max_languages=2)


def test_held_out_accuracy_on_sample_documents(spark, medium_dir):
    labels = dict(stored(medium_dir, "documents", "doc_id", "lang"))
    result = queries.identify_languages(spark, medium_dir).collect()
    assert len(result) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.97
