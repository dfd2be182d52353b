"""Streaming byte-pair encoding (BPE) and incremental decoding.

Later input can change the tokens of a prefix only through a chain of merges of increasing rank, each extending one
token further back. The longest such chain depends only on the merge list (Berglund and van der Merwe, "Formalizing
BPE Tokenization", 2023). This bounds the lookahead: a token followed by at least that much input is final.
"""

import codecs
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

Merge = tuple[int, int, int]


def compute_required_lookahead(
    merges: Sequence[Merge], token_lengths: Mapping[int, int]
) -> int:
    """Return the lookahead in bytes needed to finalise a token. Each merge is a (left, right, merged) tuple of IDs.

    ``dependency_span`` tracks how far before the unread input a token can start and still depend on it. Merging
    with such a token propagates the dependency to its left neighbour and to the merged token.
    """
    rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
    dependency_span: dict[int, int] = defaultdict(int)
    for rank, (left, right, merged) in enumerate(merges):
        if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) >= rank:
            raise ValueError(
                f"merge {rank} uses a token that a later merge makes, so no lookahead is known to suffice"
            )
        dependency_span[left] = max(
            dependency_span[left], token_lengths[left] + dependency_span[right]
        )
        dependency_span[merged] = max(dependency_span[merged], dependency_span[left])
    # Add one for the last byte read, which maps to a different token if the word ends there.
    return max(dependency_span.values(), default=0) + 1


class MergeTransducer:
    """Streaming encoder from word bytes to token IDs. Buffers at most a small multiple of the lookahead."""

    def __init__(
        self,
        merges: Sequence[Merge],
        byte_ids: Sequence[int],
        last_byte_ids: Sequence[int],
    ) -> None:
        """``byte_ids`` maps each byte to its token ID within a word; ``last_byte_ids`` applies at the end of a word."""
        self._byte_ids = byte_ids
        self._last_byte_ids = last_byte_ids
        self._merged = [merged for _, _, merged in merges]
        self._lengths = dict.fromkeys([*byte_ids, *last_byte_ids], 1)
        for left, right, merged in merges:
            self._lengths[merged] = self._lengths.get(left, 0) + self._lengths.get(
                right, 0
            )
        self._partners: list[dict[int, int]] = [
            {} for _ in range(max(self._lengths) + 1)
        ]
        for rank, (left, right, _) in enumerate(merges):
            self._partners[left][right] = rank
        self.lookahead = compute_required_lookahead(merges, self._lengths)
        self.capacity = 3 * self.lookahead + max(self._lengths.values())
        self.pending = b""

    def feed(self, data: bytes) -> list[int]:
        """Consume more bytes of the current word and return the newly finalised token IDs."""
        token_ids, offset = [], 0
        while len(self.pending) + len(data) - offset > self.capacity:
            window = (
                self.pending + data[offset : offset + self.capacity - len(self.pending)]
            )
            offset += self.capacity - len(self.pending)
            emitted_bytes = 0
            for token in self._merge([self._byte_ids[byte] for byte in window]):
                if (
                    emitted_bytes + self._lengths[token]
                    > self.capacity - self.lookahead
                ):
                    break
                emitted_bytes += self._lengths[token]
                token_ids.append(token)
            self.pending = window[emitted_bytes:]
        self.pending += data[offset:]
        return token_ids

    def finish(self, data: bytes = b"") -> list[int]:
        """Consume the rest of the current word and flush its remaining token IDs."""
        token_ids = self.feed(data)
        remaining, self.pending, byte_ids = self.pending, b"", self._byte_ids
        if remaining:
            symbols = [byte_ids[byte] for byte in remaining]
            symbols[-1] = self._last_byte_ids[remaining[-1]]
            token_ids += self._merge(symbols)
        return token_ids

    def _merge(self, symbols: list[int]) -> list[int]:
        """Apply the lowest-ranked merge, leftmost first, until none applies."""
        pair_ranks = self._partners
        merged_ids = self._merged
        no_merge = len(self._merged)
        ranks = [
            pair_ranks[left].get(right, no_merge) for left, right in pairwise(symbols)
        ]
        while ranks and (rank := min(ranks)) != no_merge:
            pos = ranks.index(rank)
            symbols[pos] = token = merged_ids[rank]
            del symbols[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = pair_ranks[symbols[pos - 1]].get(token, no_merge)
            if pos < len(ranks):
                ranks[pos] = pair_ranks[token].get(symbols[pos + 1], no_merge)
        return symbols


class ByteDecoder:
    """Incremental decoder from token IDs to text that handles characters split across tokens.

    Buffers any incomplete UTF-8 sequence and a trailing ``separator``, which is emitted only if more text
    follows. Invalid UTF-8 is replaced with U+FFFD, and unknown IDs are skipped.
    """

    def __init__(self, token_bytes: Mapping[int, bytes], separator: str) -> None:
        self._unknown = max(token_bytes) + 1
        self._bytes = pa.array(
            [token_bytes.get(token_id, b"") for token_id in range(self._unknown + 1)],
            pa.binary(),
        )
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        self._separator, self._held = separator, ""

    def feed(self, ids: np.ndarray) -> str:
        """Consume more token IDs and return the newly finalised text."""
        tokens = self._bytes.take(np.minimum(ids, self._unknown))
        text = self._held + self._utf8.decode(
            tokens.buffers()[2].to_pybytes()[: tokens.total_values_length]
        )
        self._held = self._separator if text.endswith(self._separator) else ""
        return text.removesuffix(self._held)

    def finish(self) -> str:
        """Flush the decoder and return any remaining text."""
        remaining, pending_separator, self._held = (
            self._utf8.decode(b"", final=True),
            self._held,
            "",
        )
        return remaining and pending_separator + remaining
