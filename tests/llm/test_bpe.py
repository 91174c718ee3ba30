"""Tests comparing byte-level BPE with the ``tokenizers`` library."""

import hashlib
import os
import random
import string
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fraudspark.llm import bpe, queries
from fraudspark.llm.bpe import DEFAULT_VOCABULARY, ByteBpe
from fraudspark.llm.ragged import Ragged
from fraudspark.runtime import create_local_dataframe
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_documents_df_with_ids,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"' s t re ve m ll d S l r a e 1 23 . ! <| |> <|endoftext|> é ß 漢 字 😀 ½ ٣ \u0301".split(),
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2028",
        "\u3000",
        "\u200b",
        "\0",
    ),
]


@pytest.fixture(scope="module")
def ours() -> ByteBpe:
    return ByteBpe.load()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


def reference_token_ids(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, max_examples=600)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=5,
    )
)
def test_encode_batch_matches_reference_and_round_trips(ours, library, texts):
    token_ids = ours.encode_batch(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == reference_token_ids(library, texts)
    assert ours.decode_batch(token_ids).to_pylist() == [text or "" for text in texts]
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(bpe, "PASSAGE_BYTES", 1)
        assert ours.encode_batch(pa.array(texts, pa.string())) == token_ids


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decode_batch_matches_reference(ours, library, token_ids):
    (decoded,) = ours.decode_batch(
        pa.array([token_ids], pa.list_(pa.int32()))
    ).to_pylist()
    assert decoded == library.decode(token_ids, skip_special_tokens=False)


def test_splits_long_word_at_safe_token_boundaries(ours, library):
    long_word = pa.array(
        ["".join(random.Random(0).choices(string.ascii_lowercase, k=50_000))]
    )
    assert len(ours.cuts(Ragged.of_bytes(long_word))) > 2000
    assert ours.encode_batch(long_word).to_pylist() == reference_token_ids(
        library, long_word.to_pylist()
    )


def test_round_trip_handles_edge_cases_and_preserves_columns(spark, ours, library):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "a" * 100_001,
        " " * 5000 + "x",
        generate_text(0, 100_000),
    ]
    decoded_df = ours.decode(
        ours.encode(
            with_conflicting_columns(
                make_documents_df_with_ids(spark, zip([None, 1, 2, 2, 3, 4, 5], texts))
            )
        )
    )
    assert decoded_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "token_ids",
        "decoded",
    ]
    actual = [
        row[1:]
        for row in collect_sorted_tuples(decoded_df, "doc_id", "token_ids", "decoded")
    ]
    assert actual == list(
        zip(reference_token_ids(library, texts), [text or "" for text in texts])
    )


def test_decode_skips_null_and_unknown_ids(spark, ours):
    token_ids_df = create_local_dataframe(
        spark, [(None,), ([64, None, -1, 10**6, 65],)], "token_ids array<int>"
    )
    assert collect_sorted_tuples(ours.decode(token_ids_df), "decoded") == [
        ("",),
        ("ab",),
    ]


def test_load_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_query_matches_reference(spark, corpus, corpus_texts, library):
    expected = []
    for (doc_id, text), token_ids in zip(
        corpus_texts.items(), reference_token_ids(library, corpus_texts.values())
    ):
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode())
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, corpus.path)) == expected
