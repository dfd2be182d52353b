"""Normalisation and pre-tokenization for byte-level BPE: split text into words of UTF-8 bytes before merging."""

import json
import re
import unicodedata
from collections.abc import Iterator
from typing import Any

import regex
from tokenizers import Tokenizer

# Byte-level pre-tokenization pattern, used when the tokenizer file does not specify one.
DEFAULT_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_COMPOSE = {"type": "NFC"}
_LOWER_CASE = {"type": "Lowercase"}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# Unicode White_Space characters. A transition from other text to whitespace is always a word boundary.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Safe mid-word split points: inside runs of plain letters or punctuation, each side normalises independently.
_INSIDE_WORD = "|".join(
    f"(?<=[{chars}]{{3}})(?=[{chars}]{{2}})"
    for chars in (r"A-Za-z\u4e00-\u9fa5", r"!-&(-/:-@_~")
)
_CHUNK_BOUNDARY = re.compile(
    f"(?<=[^{_SPACE}])(?=[{_SPACE}])|\\Z|(?P<inside>{_INSIDE_WORD})"
)


def _build_byte_to_unicode() -> list[str]:
    """Build the byte-to-character table. Printable Latin-1 maps to itself; other bytes map in order from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(256)
    ]


BYTE_TO_UNICODE = _build_byte_to_unicode()
_TO_LATIN_1 = {ord(character): byte for byte, character in enumerate(BYTE_TO_UNICODE)}


def token_to_bytes(token: str) -> bytes:
    """Convert a vocabulary token to the raw bytes it represents."""
    return token.translate(_TO_LATIN_1).encode("latin-1")


def iter_text_chunks(
    text: str, start: int, end: int, chunk_size: int
) -> Iterator[tuple[str, bool]]:
    """Yield ``(chunk, ends_mid_word)`` for independently splittable chunks of about ``chunk_size`` characters."""
    while start < end:
        boundary = _CHUNK_BOUNDARY.search(text, min(start + chunk_size, end), end)
        yield text[start : boundary.start()], boundary["inside"] is not None
        start = boundary.start()


class WordSplitter:
    """Split text into words exactly as the ``tokenizers`` library does for a given tokenizer config.

    Printable NFC text, by far the most common case, takes a fast path using string methods and one regex. Other
    text depends on the library's own Unicode tables and falls back to the library, which is several times slower.
    """

    def __init__(self, config: dict[str, Any]) -> None:
        self._normalizers = _get_pipeline_steps(config["normalizer"], "normalizers")
        if any(
            step not in (_COMPOSE, _WHITESPACE_NORMALIZER, _LOWER_CASE)
            for step in self._normalizers
        ):
            raise ValueError(
                "only NFC, single spaces and lower case are supported as normalisation"
            )
        match _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers"):
            case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
                "use_regex", True
            ):
                self._pattern = regex.compile(DEFAULT_WORD_PATTERN)
            case [
                {
                    "type": "Split",
                    "behavior": "Removed",
                    "invert": True,
                    "pattern": {"Regex": pattern},
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]:
                self._pattern = regex.compile(pattern)
            case _:
                raise ValueError(
                    "only byte-level splitting by a pattern, without a prefix space, is supported"
                )
        empty_model = {"model": config["model"] | {"vocab": {}, "merges": []}}
        self._library = Tokenizer.from_str(json.dumps(config | empty_model))

    def split(self, text: str) -> list[str]:
        """Normalise ``text`` and split it into words."""
        single_line = text.replace("\n", " ").replace("\r", " ").replace("\t", " ")
        if not (
            single_line.isprintable() and unicodedata.is_normalized("NFC", single_line)
        ):
            return self._split_unusual(text)
        if _WHITESPACE_NORMALIZER in self._normalizers:
            text = re.sub("  +", " ", single_line)
        if _LOWER_CASE in self._normalizers:
            # The library lowercases each character independently, so it never produces a word-final sigma.
            text = text.replace("Σ", "σ").lower()
        return self._pattern.findall(text, concurrent=False)

    def _split_unusual(self, text: str) -> list[str]:
        if self._normalizers:
            text = self._library.normalizer.normalize_str(text)
        return [
            token_to_bytes(word).decode()
            for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]


def _get_pipeline_steps(
    component: dict[str, Any] | None, steps_key: str
) -> list[dict[str, Any]]:
    return [] if component is None else component.get(steps_key, [component])
