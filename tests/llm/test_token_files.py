"""Test token files against reference tokenization of whole texts."""

import itertools
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelwise.llm import queries
from reelwise.llm.token_files import (
    TokenFileLayout,
    TokenFile,
    read_token_files,
    write_token_files,
)
from reelwise.llm.tokens import encoder_for
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, id_order, stored, table

EDGE_CASE_FRAGMENTS = [
    *"ab1'.é漢🙂  \n\t\x1c\x85\xa0\u2003\u3000\x00",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def read_tokenizer_definition(filename: str = "byte_bpe_50k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(encode, texts):
    actual = encoder_for(read_tokenizer_definition()).encode(pa.array(texts))
    assert [ids.tolist() for ids in actual] == list(map(encode, texts))


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    definition = read_tokenizer_definition("word_bpe_49k.json")
    text = "Two  Words, then MORE"
    expected = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    actual = encoder_for(definition).encode(pa.array([text, None]))
    assert [ids.tolist() for ids in actual] == [expected, []]


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_round_trip_and_random_access(spark, tmp_path, encode, planes):
    gen = TextGenerator(6)
    rows = [*((n * 7 % 100, gen.text(n)) for n in range(100)), (55, gen.text(30_000))]
    rows += EDGE_CASE_TEXTS
    layout = TokenFileLayout(planes, ids_per_chunk=333, ids_per_file=4_000)
    write_token_files(table(spark, rows), str(tmp_path), layout=layout, n_ranges=4)
    result = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    token_ids = [tuple(np.frombuffer(row.ids, "<u4").tolist()) for row in result]
    doc_ids = [row.doc_id for row in result]
    assert Counter(zip(doc_ids, token_ids)) == Counter(
        (row[0], (*encode(row[1]), 0)) for row in rows
    )
    assert doc_ids == sorted(doc_ids, key=id_order)
    assert [row.start for row in result] == [
        0,
        *itertools.accumulate(map(len, token_ids[:-1])),
    ]

    first_path, *other_paths = sorted(tmp_path.glob("*.tokens"))
    assert len(other_paths) > 3
    with pa.OSFile(str(first_path)) as file:
        assert (
            TokenFile(file).read(300, 1_111).tolist()
            == [*itertools.chain(*token_ids)][300:1_111]
        )


def test_empty_input_writes_no_files(spark, tmp_path):
    assert write_token_files(table(spark, []), str(tmp_path)).count() == 0
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_query_on_sample_documents(spark, medium_dir, encode):
    expected, start = [], 0
    for doc_id, text in sorted(stored(medium_dir, "documents", "doc_id", "text")):
        token_ids = np.array([*encode(text), 0], "<u4")
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert (
        sorted(queries.tokenize_documents(spark, medium_dir).drop("file").collect())
        == expected
    )
