"""Encode and decode a corpus with a byte-level BPE tokenizer.

Tokenizers are loaded from ``tokenizers`` JSON files, and these operators reproduce that library's output. Text is
streamed through ``bpe_words`` and the ``bpe_stream`` transducer without a shuffle. Token IDs are stored as
little-endian unsigned 32-bit integers, the format that training jobs read.
"""

import json
import re
import struct
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from typing import Any

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length

from loadlens.llm.bpe_stream import ByteDecoder, MergeTransducer
from loadlens.llm.bpe_words import (
    BYTE_TO_UNICODE,
    WordSplitter,
    token_to_bytes,
    iter_text_chunks,
)
from loadlens.llm.corpus import BoundedCache, map_values, text_or_empty

ID_BYTES = 4
IDS_PER_CHUNK = 1 << 16
CHARACTERS_PER_CHUNK = 1 << 12


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each document's full text, returning ``doc_id`` and binary ``token_ids`` for every input row.

    Special tokens are recognised in the text but never added. Null and empty texts produce no token IDs.
    Rows are encoded independently, so null and duplicate document IDs pass through and empty input returns no rows.
    """
    tokenizer_broadcast = _broadcast_tokenizer(docs, tokenizer_path)

    def make_encoder() -> Callable[[str], tuple[bytes]]:
        codec = Codec(json.loads(tokenizer_broadcast.value))
        return lambda text: (codec.encode(text),)

    return map_values(
        docs.select("doc_id", text_or_empty().alias("text")),
        "text",
        make_encoder,
        "token_ids binary",
    )


def decode(
    encoded_df: DataFrame, tokenizer_path: str, restore_bytes: bool = False
) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and ``decoded`` for every input row. Null decodes to an empty string.

    If the tokenizer defines no decoder, the raw token strings are joined with spaces, unless ``restore_bytes``
    is set to convert them back to the text they represent. Out-of-vocabulary IDs are skipped.
    """
    tokenizer_broadcast = _broadcast_tokenizer(encoded_df, tokenizer_path)

    def make_decoder() -> Callable[[bytes | None], tuple[str]]:
        codec = Codec(json.loads(tokenizer_broadcast.value), restore_bytes)
        return lambda token_ids: (codec.decode(token_ids or b""),)

    return map_values(
        encoded_df.select("doc_id", "token_ids"),
        "token_ids",
        make_decoder,
        "decoded string",
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, restore_bytes: bool = False
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, returning the token IDs and the text as a model will see it."""
    tokenizer_broadcast = _broadcast_tokenizer(docs, tokenizer_path)

    def make_round_trip_fn() -> Callable[[str], tuple[bytes, str]]:
        codec = Codec(json.loads(tokenizer_broadcast.value), restore_bytes)
        return lambda text: (token_ids := codec.encode(text), codec.decode(token_ids))

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return map_values(
        texts, "text", make_round_trip_fn, "token_ids binary, decoded string"
    )


def token_count(token_ids: Column) -> Column:
    """Return the number of token IDs in a packed binary value."""
    return (octet_length(token_ids) / ID_BYTES).cast("long")


def _broadcast_tokenizer(df: DataFrame, tokenizer_path: str) -> Broadcast:
    """Broadcast the tokenizer JSON. Unsupported tokenizers fail on the driver, before any task starts."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    Codec(json.loads(tokenizer_json))
    return df.sparkSession.sparkContext.broadcast(tokenizer_json)


class Codec:
    """Per-task encoder and decoder, with a bounded cache of token IDs for short words."""

    def __init__(self, config: dict[str, Any], restore_bytes: bool = False) -> None:
        _validate_tokenizer(config)
        self._splitter = WordSplitter(config)
        self._transducer = build_merge_transducer(config["model"])
        self._word_ids = BoundedCache(partial(_word_ids, self._transducer))
        self._added = {
            token["content"]: _pack_ids([token["id"]])
            for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )
        self._decoder = build_byte_decoder(config, restore_bytes)

    def encode(self, text: str) -> bytes:
        """Encode ``text`` as packed token IDs."""
        return b"".join(self.stream(text))

    def stream(
        self, text: str, chunk_size: int = CHARACTERS_PER_CHUNK
    ) -> Iterator[bytes]:
        """Encode ``text`` about ``chunk_size`` characters at a time, yielding packed IDs as they are finalised."""
        start = 0
        for added_match in self._added_pattern.finditer(text):
            yield from self._ordinary(
                iter_text_chunks(text, start, added_match.start(), chunk_size)
            )
            yield self._added[added_match[0]]
            start = added_match.end()
        yield from self._ordinary(iter_text_chunks(text, start, len(text), chunk_size))

    def _ordinary(self, chunks: Iterator[tuple[str, bool]]) -> Iterator[bytes]:
        for text, ends_mid_word in chunks:
            words = self._splitter.split(text)
            partial_word = words.pop() if ends_mid_word else ""
            if words and self._transducer.pending:
                yield _word_ids(self._transducer, words.pop(0))
            yield b"".join(map(self._word_ids.__getitem__, words))
            yield _pack_ids(self._transducer.feed(partial_word.encode()))

    def decode(self, token_ids: bytes) -> str:
        """Decode packed token IDs to text."""
        ids = np.frombuffer(token_ids, "<u4")
        batches = (
            ids[start : start + IDS_PER_CHUNK]
            for start in range(0, len(ids), IDS_PER_CHUNK)
        )
        return "".join(map(self._decoder.feed, batches)) + self._decoder.finish()


def build_merge_transducer(model: dict[str, Any]) -> MergeTransducer:
    """Build a merge transducer from the ``model`` section of a tokenizer file."""
    vocab = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return MergeTransducer(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        [vocab[char] for char in BYTE_TO_UNICODE],
        [vocab[char + word_suffix] for char in BYTE_TO_UNICODE],
    )


def build_byte_decoder(config: dict[str, Any], restore_bytes: bool) -> ByteDecoder:
    """Build an incremental decoder for a tokenizer. See ``decode`` for the output format."""
    emit_raw_tokens = config["decoder"] is None and not restore_bytes
    word_suffix = restore_bytes and config["model"].get("end_of_word_suffix")
    separator = " " if emit_raw_tokens or word_suffix else ""

    def to_output_bytes(token: str) -> bytes:
        if emit_raw_tokens:
            return f"{token}{separator}".encode()
        if word_suffix and token.endswith(word_suffix):
            return token_to_bytes(token.removesuffix(word_suffix)) + separator.encode()
        return token_to_bytes(token)

    vocab_bytes = {
        token_id: to_output_bytes(token)
        for token, token_id in config["model"]["vocab"].items()
    }
    added_bytes = {
        token["id"]: f"{token['content']}{separator}".encode()
        for token in config["added_tokens"]
    }
    return ByteDecoder(vocab_bytes | added_bytes, separator)


def _validate_tokenizer(config: dict[str, Any]) -> None:
    model = config["model"]
    if model.get("type") != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        raise ValueError(
            "only BPE without dropout, subword prefixes and whole-word lookup is supported"
        )
    unsupported_options = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    ]
    if any(
        token[option]
        for token in config["added_tokens"]
        for option in unsupported_options
    ):
        raise ValueError("only added tokens that match literally are supported")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        raise ValueError("only a byte-level decoder, or none, is supported")


def _word_ids(transducer: MergeTransducer, word: str) -> bytes:
    return _pack_ids(transducer.finish(word.encode()))


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
