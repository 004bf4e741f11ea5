"""Byte-pair encoding (BPE) using greedy longest match with backtracking instead of iterative merging.

A token sequence is the BPE encoding if and only if every adjacent pair is compatible, meaning that
encoding the pair's bytes yields the same two tokens. That sequence is unique, so the search takes the
longest token at each position, tries shorter ones if it is incompatible with the previous token, and
backtracks if none is compatible. Dead-end positions are never revisited, so it runs in linear time.

Bytes are stored as Latin-1 strings, one character per byte, because the automaton matches strings.
"""

import base64
import math
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick

_PAIR_CACHE_SIZE = 1 << 17


class BacktrackingEncoder:
    """Encodes pre-tokens using a vocabulary's merge `ranks`, which also serve as token ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        # Tokens that are unreachable by merging are omitted. They can only match an entire pre-token.
        self._halves = {
            token: pair for token in self.ranks if (pair := self._last_merge(token))
        }
        if any(
            self._made_at(part) > self.ranks[token]
            for token, pair in self._halves.items()
            for part in pair
        ):
            raise ValueError("The ranks are not in the order of their merges.")

    @classmethod
    def from_file(cls, path: str) -> "BacktrackingEncoder":
        """Load an encoder from a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def encode(self, pre_token: bytes) -> list[int]:
        """Return the same token ids as repeatedly merging the lowest-ranked pair, leftmost first."""
        text = pre_token.decode("latin-1")
        ranks = self.ranks
        if text in ranks:
            return [ranks[text]]
        # Default to single-byte tokens. Matches are ordered by end position, so the last one per start is the longest.
        longest_matches = [*text, None]
        for last_index, (offset, token) in self._automaton.iter(text):
            longest_matches[last_index - offset] = token
        is_compatible = self._fits
        longest_prefixes = self._shorter
        tokens: list[str] = []
        dead_ends: set[int] = set()
        position, token = 0, longest_matches[0]
        while token:
            end = position + len(token)
            if end not in dead_ends and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                position, token = end, longest_matches[end]
            elif len(token) > 1:
                token = longest_prefixes[token]
            else:
                dead_ends.add(position)
                token = tokens.pop()
                position -= len(token)
        return [ranks[token] for token in tokens]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check that no merge would cross the boundary between two tokens by undoing their merges, latest first."""
        rank_limit = math.inf
        while self.ranks.get(left + right, math.inf) >= rank_limit:
            left_rank = self._made_at(left)
            right_rank = self._made_at(right)
            if left_rank > right_rank:
                left = self._halves[left][1]
                rank_limit = left_rank
            elif right_rank >= 0:
                # On a rank tie, the cross-boundary merge takes priority because it is further left.
                right = self._halves[right][0]
                rank_limit = right_rank + 1
            else:
                return True
        return False

    def _made_at(self, token: str) -> int:
        return self.ranks[token] if len(token) > 1 else -1

    def _last_merge(self, token: str) -> tuple[str, ...] | None:
        parts = list(token)
        while len(parts) > 2:
            pair_ranks = [
                self.ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            if min(pair_ranks) == math.inf:
                return None
            index = pair_ranks.index(min(pair_ranks))
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return tuple(parts) if len(parts) == 2 else None

    @cached_property
    def _fits(self):
        return lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Build an Aho-Corasick automaton over the merged tokens.

        One single-byte token is also included, because an empty automaton cannot be searched.
        """
        automaton = ahocorasick.Automaton()
        for token in ["\xff", *self._halves]:
            automaton.add_word(token, (len(token) - 1, token))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _shorter(self) -> dict[str, str]:
        """Map each merged token to its longest proper prefix that is also a token."""
        return {
            token: next(
                (
                    token[:end]
                    for end in range(len(token) - 1, 1, -1)
                    if token[:end] in self._halves
                ),
                token[0],
            )
            for token in self._halves
        }
