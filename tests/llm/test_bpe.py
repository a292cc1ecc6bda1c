"""Test that chunked encoding gives the same ids and decoded text as ``tokenizers`` does on the full input."""

from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_column,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows
from ticketlake.llm import codec as codec_module
from ticketlake.llm.bpe import (
    EncodedSpan,
    merge_spans,
    decode_documents,
    encode_documents,
    split_into_leaves,
)
from ticketlake.llm.codec import Codec
from ticketlake.llm.queries import get_standard_tokenizer_path, token_round_trip

# Fragments whose tokenization depends on the surrounding context, sometimes at long range.
EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    *"a ab the 's ' ! ~ 7 \u0301 \u0316 \u1100 \u1161 Σ <|endoftext|>".split(),
]
REPEATED_FRAGMENTS = st.tuples(
    st.sampled_from(EDGE_CASE_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 7, 131])
).map(lambda pair: pair[0] * pair[1])


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_path(request):
    """Parametrize over a tokenizer that drops whitespace and one that preserves it."""
    return Path(get_standard_tokenizer_path()).with_name(request.param)


@pytest.fixture(scope="module")
def codec(tokenizer_path):
    return Codec(tokenizer_path.read_text(encoding="utf-8"))


@settings(deadline=None, max_examples=150)
@given(
    text=st.lists(REPEATED_FRAGMENTS | st.text(max_size=5), max_size=30).map("".join),
    leaf_chars=st.integers(20, 300),
)
@example(text="a" * 1_001, leaf_chars=100)
@example(text="cafe" + "\u0316" * 700 + "\u0301 noir", leaf_chars=200)
def test_tree_merge_and_word_cache_match_full_text_encoding(codec, text, leaf_chars):
    leaves = split_into_leaves(text, leaf_chars)
    spans = [
        EncodedSpan(leaf, ids.values.to_numpy())
        for leaf, ids in zip(leaves, codec.encode(pa.array(leaves)))
    ]
    assert (
        merge_spans(spans, codec.encode_one).ids.tolist()
        == codec.encode_one(text).tolist()
    )


def test_merge_without_whitespace_reencodes_only_a_small_window(codec):
    text = "".join(words(4_000, 0))
    window_lengths = []
    spans = [
        EncodedSpan(leaf, codec.encode_one(leaf))
        for leaf in split_into_leaves(text, len(text) - 1)
    ]
    merged = merge_spans(
        spans,
        lambda window: window_lengths.append(len(window)) or codec.encode_one(window),
    )
    assert (
        merged.ids.tolist() == codec.encode_one(text).tolist()
        and sum(window_lengths) < 1_000
    )


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text("aAbsSéÉßµªÿİŒ×'.,;:!?~7  \u00a0\u0301", max_size=30),
        min_size=1,
        max_size=4,
    )
)
@example(texts=["Word word word, WORD?! <|endoftext|>. <|ENDOFTEXT|> It'S İ. ... a.b"])
def test_word_variants_with_shared_stem_encode_correctly(codec, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == [
        codec.encode_one(text).tolist() for text in texts
    ]


@pytest.mark.parametrize("change", ["keeps_case", "keeps_marks", "added_word"])
def test_stems_are_not_shared_when_tokenizer_distinguishes_variants(change):
    reference = Tokenizer.from_file(get_standard_tokenizer_path())
    text = "Word word word, Wordy."
    if change == "keeps_case":
        reference.normalizer = normalizers.NFC()
    elif change == "keeps_marks":
        reference.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    else:
        reference.add_special_tokens(["Word"])
    assert Codec(reference.to_str()).encode(pa.array([text])).to_pylist() == [
        reference.encode(text).ids
    ]


def test_full_word_cache_does_not_affect_encoding(codec, monkeypatch):
    monkeypatch.setattr(codec_module, "MAX_CACHE_BYTES", 5_000)
    for text in [generate_text(100, seed % 4) for seed in range(12)]:
        assert codec.encode(pa.array([text])).to_pylist() == [
            codec.encode_one(text).tolist()
        ]


def test_edge_case_rows_match_reference_tokenizer(spark, small_batches, tokenizer_path):
    reference = Tokenizer.from_file(str(tokenizer_path))
    long_text = generate_text(9_000, 1)
    texts = [*EDGE_CASE_TEXTS, long_text, "".join(words(3_000, 2))]
    pairs = [
        *enumerate(texts),
        (None, long_text),
        (None, long_text),
        (3, "one"),
        (3, long_text),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, pairs), "ids", "leaf", "digest"
    )
    encoded_df = encode_documents(
        docs, str(tokenizer_path), with_decoded=True, leaf_chars=1_000
    )
    expected_ids = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in pairs
    ]
    expected = [
        (doc_id, ids, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected_ids
    ]
    assert sorted(collect_sorted_rows(encoded_df), key=repr) == sorted(
        expected, key=repr
    )


def test_decoding_skips_invalid_token_ids(spark, tokenizer):
    rows = [(1, [320, None, -1, 10**6, 49_407]), (2, []), (3, None)]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"),
        get_standard_tokenizer_path(),
    )
    assert collect_sorted_rows(decoded_df) == [
        (1, tokenizer.decode([320, 49_407], skip_special_tokens=False)),
        (2, ""),
        (3, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_documents(
            make_documents_df(spark, {}), get_standard_tokenizer_path()
        ).collect()
        == []
    )


def test_query_digests_match_reference_tokenizer(spark, each_data_dir, tokenizer):
    texts = read_sample_column(each_data_dir, "documents", "text")
    expected = []
    for doc_id, encoding in zip(
        texts, tokenizer.encode_batch([text or "" for text in texts.values()])
    ):
        hash_inputs = " ".join(map(str, encoding.ids)), tokenizer.decode(
            encoding.ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(encoding),
                *(sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    assert collect_sorted_rows(token_round_trip(spark, each_data_dir)) == sorted(
        expected
    )
