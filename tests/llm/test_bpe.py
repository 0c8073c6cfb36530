"""Compare BPE encoding with the reference tokenizer on full texts. Test texts, even malformed ones, are synthetic."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer, models

from claimloom.llm import bpe
from claimloom.llm.queries import TOKENIZER_FILE, document_tokens, read_corpus_table
from claimloom.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_edge_case_documents,
    table,
    with_clashing_columns,
)
from tests.support import (
    assert_rows,
    get_test_data_dir,
    get_physical_plan,
    collect_rows,
)

# Inputs that could make word boundaries differ from the tokenizer's: contractions, special tokens, characters
# that compose or change length when lowercased, and Unicode-only whitespace.
EDGE_CASE_FRAGMENTS = [
    *"aZé1'<|>=.,-!` \n\t\x1c\x00\x85  ​̸́İΣßǅक़²中🙂”",
    *[
        "'s",
        "'LL",
        "word",
        "  ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|EndOfText|>",
        "\U0001e290",
    ],
]


def load(name: str = TOKENIZER_FILE) -> Vocabulary:
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_with_reference_tokenizer(
    vocabulary: Vocabulary, text: str | None
) -> list[int]:
    return vocabulary.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("name", "common_words"),
    [
        (TOKENIZER_FILE, 0),
        (TOKENIZER_FILE, 200),
        ("byte_bpe_50k.json", bpe.MAX_COMMON_WORDS),
    ],
)
def test_encode_and_decode_match_reference_tokenizer(spark, name, common_words):
    vocabulary, rng = load(name), random.Random(4)
    rows = make_edge_case_documents() + [
        (doc_id, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=30)), None, None)
        for doc_id in range(1500)
    ]
    encoded_df = bpe.encode(
        with_clashing_columns(table(spark, rows)), vocabulary, common_words
    )
    expected = [
        (doc_id, encode_with_reference_tokenizer(vocabulary, text))
        for doc_id, text, *_ in rows
    ]
    assert_rows(
        bpe.decode(encoded_df.selectExpr("*", "ids as copy"), vocabulary),
        [
            (doc_id, ids, vocabulary.tokenizer.decode(ids, skip_special_tokens=False))
            for doc_id, ids in expected
        ],
    )


def test_corpus_digests_match_reference_and_plan_reuses_exchange(spark):
    vocabulary = load()
    data_dir = get_test_data_dir("sf0.1")
    expected = []
    doc_ids, texts = zip(
        *collect_rows(read_corpus_table(spark, data_dir).select("doc_id", "text"))
    )
    for doc_id, encoding in zip(
        doc_ids, vocabulary.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ):
        digest_inputs = " ".join(map(str, encoding.ids)), vocabulary.tokenizer.decode(
            encoding.ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(encoding),
                *(sha256(text.encode()).hexdigest() for text in digest_inputs),
            )
        )
    digests_df = document_tokens(spark, data_dir)
    assert_rows(digests_df, expected)
    assert "ReusedExchange" in get_physical_plan(digests_df)


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    malformed_df = spark.sql("SELECT 1L AS doc_id, cast(x'61ff2062' AS string) AS text")
    assert_rows(
        bpe.encode(malformed_df, load()),
        [(1, encode_with_reference_tokenizer(load(), "a� b"))],
    )


def test_decode_skips_null_and_unknown_ids_and_preserves_other_columns(spark):
    vocabulary = load()
    [token_id] = encode_with_reference_tokenizer(vocabulary, "word")
    encoded_df = table(
        spark,
        [(None,), ([],), ([None, token_id, -1, 10**6, token_id],)],
        "ids array<int>",
    )
    assert_rows(
        bpe.decode(encoded_df, vocabulary), [("",), ("",), ("word</w> word</w>",)]
    )
    assert_conflicting_columns_preserved(
        bpe.decode(with_clashing_columns(encoded_df), vocabulary)
    )


def test_empty_input_returns_no_rows(spark):
    assert bpe.decode(bpe.encode(table(spark, []), load()), load()).isEmpty()


def test_rejects_tokenizer_that_merges_across_word_boundaries(tmp_path):
    Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])).save(
        str(tmp_path / "other.json")
    )
    with pytest.raises(ValueError, match="each word on its own"):
        Vocabulary.load(str(tmp_path / "other.json"))
