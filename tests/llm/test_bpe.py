import hashlib
import subprocess
import sys
from itertools import accumulate

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from freightlens.llm import bpe
from freightlens.llm.batches import flatten_bytes
from freightlens.llm.pretokenizer import PreTokenizer
from freightlens.llm.queries import token_round_trip
from tests.builders import collect_by_key, create_df, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_texts,
    with_conflicting_columns,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TRICKY_TEXTS = st.lists(
    st.text("'''stmdrevl S   \n\t\xa0\x1c1²!é漢😀́\0", max_size=25), max_size=5
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


@pytest.fixture(scope="module")
def published(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.Encoder(ranks)


@pytest.fixture(scope="module")
def pretokenizer():
    return PreTokenizer()


@settings(deadline=None, max_examples=500)
@given(TRICKY_TEXTS)
def test_pretokenizer_matches_reference_regex(pretokenizer, texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    starts = pretokenizer.piece_starts(data, offsets).tolist()
    pieces = [
        data[start:end].tobytes().decode()
        for start, end in zip(starts, [*starts[1:], len(data)])
    ]
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]


@settings(deadline=None, max_examples=300)
@given(TRICKY_TEXTS | st.lists(st.text()))
def test_token_ids_match_tiktoken(encoder, published, texts):
    ids, _ = encoder(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [published.encode_ordinary(text) for text in texts]


def test_code_point_classification_matches_tiktoken(encoder, published):
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert encoder(pa.array([text]))[0][0].as_py() == published.encode_ordinary(text)


def test_encoder_unpickles_without_package_installed(encoder):
    script = "import pickle, sys; sys.modules['freightlens'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(encoder), check=True
    )


def test_equal_ranks_merge_from_the_left():
    assert bpe.merge_pairs(b"aaa", {b"a": 0, b"aa": 1}) == (1, 0)


def test_edge_case_long_and_duplicate_texts_round_trip(spark, ranks, published):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
        "ab" * 30_000,
        " " * 9_999,
        "same",
        "same",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "Token_Ids"
    )
    rows = records(bpe.decode(bpe.encode(docs.coalesce(1), ranks), ranks))
    assert [row["text"] for row in rows] == texts
    for row in rows:
        token_lengths = map(len, published.decode_tokens_bytes(row["token_ids"]))
        assert row["token_ids"] == published.encode_ordinary(row["text"] or "")
        assert row["token_offsets"] == list(accumulate(token_lengths, initial=0))[:-1]
        assert row["decoded"] == (row["text"] or "").encode()
        assert row["key"] == "mine"


def test_unknown_ids_decode_to_null(spark, ranks):
    rows = [(0, None), (1, [ranks[b"a"]]), (2, [10**6]), (3, [-1]), (4, [1, None])]
    decoded = bpe.decode(create_df(spark, "n int, token_ids array<int>", rows), ranks)
    assert collect_by_key(decoded, "n", "decoded") == {
        0: b"",
        1: b"a",
        2: None,
        3: None,
        4: None,
    }


def test_handles_empty_table_and_rejects_incomplete_vocabulary(spark, ranks):
    assert bpe.decode(bpe.encode(documents(spark, []), ranks), ranks).collect() == []
    with pytest.raises(ValueError, match="256"):
        bpe.encode(documents(spark, []), {b"a": 0})


def test_token_round_trip_digests_match_tiktoken(spark, tiny_tables, published):
    expected = {}
    for doc_id, text in load_texts(tiny_tables).items():
        ids = published.encode_ordinary(text)
        digests = (
            hashlib.sha256(x.encode()).hexdigest()
            for x in (",".join(map(str, ids)), text)
        )
        expected[doc_id] = (len(ids), *digests)
    result = token_round_trip(spark, tiny_tables)
    assert (
        collect_by_key(result, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )
