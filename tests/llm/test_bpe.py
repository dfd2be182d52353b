"""Test the streaming BPE encoder and decoder against the ``tokenizers`` library and a whole-word reference merge."""

import hashlib
import json
import random
import struct
import sys
import unicodedata
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from loadlens.llm import bpe
from loadlens.llm.bpe_stream import ByteDecoder, MergeTransducer
from loadlens.llm.bpe_words import WordSplitter, token_to_bytes
from loadlens.llm.corpus import read_documents
from loadlens.llm.queries import BPE_TOKENIZER, token_digests, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    collect_sorted_rows,
)

BYTES = range(256)
LOSSLESS_TOKENIZER = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *"aBßΣİ漢🙂7!'- \u0301\u2003\xa0\x1c\x85\n\t",
    "  ",
    "'ll",
    "'S",
    "there",
    "!!!!",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[BPE_TOKENIZER, LOSSLESS_TOKENIZER])
def tokenizers(request):
    path = get_tokenizer_path(request.param)
    return bpe.Codec(
        json.loads(Path(path).read_text(encoding="utf-8"))
    ), Tokenizer.from_file(path)


def reference_round_trip(reference, text):
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids), reference.decode(
        ids, skip_special_tokens=False
    )


@settings(max_examples=600, deadline=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join) | st.text(),
    st.integers(1, 12),
)
def test_streaming_matches_reference_for_any_text_and_chunk_size(
    tokenizers, text, chunk_size
):
    codec, reference = tokenizers
    token_ids = b"".join(codec.stream(text, chunk_size))
    assert (token_ids, codec.decode(token_ids)) == reference_round_trip(reference, text)


def test_encodes_words_longer_than_lookahead(tokenizers):
    codec, reference = tokenizers
    rng = random.Random(1)
    for text in [
        "a" * 9_001,
        "=" * 5_000,
        "".join(rng.choices("theingsoa", k=20_000)),
        "漢字" * 3_000,
        "🙂" * 1_500,
    ]:
        assert codec.encode(text) == reference_round_trip(reference, text)[0]


def test_splitter_matches_reference_for_printable_nfc_characters():
    path = get_tokenizer_path(BPE_TOKENIZER)
    splitter = WordSplitter(json.loads(Path(path).read_text(encoding="utf-8")))
    reference = Tokenizer.from_file(path)
    samples = (
        f"q{character}1{character}"
        for character in map(chr, range(sys.maxunicode))
        if character.isprintable()
    )
    nfc_samples = [
        sample for sample in samples if unicodedata.is_normalized("NFC", sample)
    ]
    for start in range(0, len(nfc_samples), 500):
        text = " ".join(nfc_samples[start : start + 500])
        words = reference.pre_tokenizer.pre_tokenize_str(
            reference.normalizer.normalize_str(text)
        )
        assert splitter.split(text) == [
            token_to_bytes(word).decode() for word, _ in words
        ]


def reference_bpe_merge(merges, symbols):
    for left, right, merged in merges:
        i = 0
        while i < len(symbols) - 1:
            if symbols[i : i + 2] == [left, right]:
                symbols[i : i + 2] = [merged]
            i += 1
    return symbols


def test_lookahead_is_sufficient_for_random_merge_lists():
    rng = random.Random(2)
    word_final_ids = range(256, 512)
    for _ in range(300):
        inner_symbols, final_symbols, pairs = [0, 1, 2], [256, 257, 258], {}
        for merged in range(512, 512 + rng.randint(1, 12)):
            left = rng.choice(inner_symbols)
            right = rng.choice(inner_symbols + inner_symbols + final_symbols)
            if pairs.setdefault((left, right), merged) == merged:
                (final_symbols if right in final_symbols else inner_symbols).append(
                    merged
                )
        merges = [(*pair, merged) for pair, merged in pairs.items()]
        word = bytes(rng.choices(range(3), k=400))
        transducer = MergeTransducer(merges, BYTES, word_final_ids)
        tokens = []
        for start in range(0, len(word), 7):
            tokens += transducer.feed(word[start : start + 7])
            assert len(transducer.pending) <= transducer.capacity
        assert tokens and tokens + transducer.finish() == reference_bpe_merge(
            merges, [*word[:-1], word_final_ids[word[-1]]]
        )


def test_merge_chain_determines_lookahead():
    # Whether 0 merges with 1 depends on whether the word continues after 8.
    chain = [(left, left + 1, 300 + left) for left in reversed(range(9))]
    assert MergeTransducer(chain, BYTES, BYTES).lookahead == 10
    assert MergeTransducer(chain[::-1], BYTES, BYTES).lookahead == 2
    with pytest.raises(ValueError, match="later merge"):
        MergeTransducer([(300, 0, 301), (0, 1, 300)], BYTES, BYTES)


def test_decoder_buffers_incomplete_utf8_sequences():
    decoder = ByteDecoder({0: b"a\xf0\x9f", 1: b"\x99", 2: b"\x82 "}, separator=" ")
    assert [decoder.feed(np.array([token])) for token in (0, 1, 99, 2, 0)] == [
        "a",
        "",
        "",
        "🙂",
        " a",
    ]
    assert (decoder.finish(), decoder.finish()) == ("\ufffd", "")


def test_edge_case_rows_match_reference(spark):
    path = get_tokenizer_path(BPE_TOKENIZER)
    reference = Tokenizer.from_file(path)
    result = bpe.encode_and_decode(
        make_corpus(spark, EDGE_CASE_ROWS, clashing=True).coalesce(2), path
    )
    assert collect_sorted_rows(result) == sort_rows(
        (doc_id, *reference_round_trip(reference, text))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert bpe.encode(make_corpus(spark, []), path).collect() == []


def test_sample_digests_match_reference(spark, data_root):
    reference = Tokenizer.from_file(get_tokenizer_path(BPE_TOKENIZER))
    data_dir = f"{data_root}/sf0.001"
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_documents(spark, data_dir), "doc_id", "text"
    ):
        ids, decoded = reference_round_trip(reference, text)
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, decoded.encode()))
        expected.append((doc_id, len(ids) // 4, *digests))
    assert collect_sorted_rows(token_digests(spark, data_dir)) == sort_rows(expected)


def test_byte_level_tokenizer_round_trip_is_lossless(spark):
    path = get_tokenizer_path(LOSSLESS_TOKENIZER)
    encoded = bpe.encode(make_corpus(spark, EDGE_CASE_ROWS).coalesce(1), path)
    null_token_ids = spark.range(1, numPartitions=1).select(
        "id", lit(None).cast("binary")
    )
    expected = [(0, ""), *((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)]
    assert collect_sorted_rows(
        bpe.decode(encoded.union(null_token_ids), path)
    ) == sort_rows(expected)


def test_restore_bytes_decodes_to_normalized_words():
    definition = json.loads(
        Path(get_tokenizer_path(BPE_TOKENIZER)).read_text(encoding="utf-8")
    )
    codec = bpe.Codec(definition, restore_bytes=True)
    assert (
        codec.decode(codec.encode("Größe,\n 漢字 🙂<|endoftext|>"))
        == "größe , 漢字 🙂 <|endoftext|>"
    )
    with pytest.raises(ValueError, match="supported"):
        bpe.Codec(definition | {"normalizer": {"type": "NFKD"}})
