"""A segment tree over runs of pre-tokens, for incrementally updating a text's token count after edits."""

from collections.abc import Iterator, Sequence

import numpy as np

from tallyard.llm.tokens import Tokenizer

LEAF_SIZE = 32
# Maximum number of characters the pre-tokenizer regex reads past the end of a pre-token.
_LOOKAHEAD = 2
_CHARS, _TOKENS = 0, 1


def build_segment_tree(leaves: np.ndarray) -> np.ndarray:
    """Build a segment tree of (characters, tokens) sums. Node 1 is the root; node `n` has children `2n` and `2n + 1`."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = np.zeros((2 * width, 2), np.int32)
    nodes[width : width + len(leaves)] = leaves
    while width := width // 2:
        nodes[width : 2 * width] = (
            nodes[2 * width : 4 * width : 2] + nodes[2 * width + 1 : 4 * width : 2]
        )
    return nodes


class TokenTree:
    """A text and its segment tree, with leaves aligned to pre-token boundaries."""

    def __init__(self, text: str, nodes: np.ndarray, tokenizer: Tokenizer) -> None:
        self.text = text
        self.nodes = nodes
        self.reencoded_chars = 0
        self._tokenizer = tokenizer

    @property
    def tokens(self) -> int:
        """The token count of the whole text."""
        return int(self.nodes[1, _TOKENS])

    def replace(self, start: int, end: int, replacement: str) -> None:
        """Replace the characters `[start, end)` and re-encode only the affected leaves.

        Re-encoding begins at the first leaf whose lookahead could reach `start`, and stops at the first
        position after the edit where a new pre-token ends on an old leaf boundary. The regex has no
        lookbehind, so the rest of the text splits as before.
        """
        self.text = self.text[:start] + replacement + self.text[end:]
        length_delta = len(replacement) - (end - start)
        first_leaf, region_start = self._leaf_at(max(start - _LOOKAHEAD, 0))
        old_ends = self._leaf_ends(first_leaf, region_start)
        last_leaf, old_end = next(old_ends)

        pre_tokens = []
        for match in self._tokenizer.pre_token.finditer(self.text, region_start):
            pre_tokens.append((len(match[0]), self._tokenizer.count_one(match[0])))
            while old_end < max(end, match.end() - length_delta):
                last_leaf, old_end = next(old_ends)
            if old_end + length_delta == match.end():
                break
        else:
            last_leaf = len(self.nodes) - 1
        self.reencoded_chars += sum(chars for chars, _ in pre_tokens)
        self._refill(first_leaf, last_leaf + 1, pre_tokens)

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at `offset`."""
        node, start, chars = 1, 0, self.nodes[:, _CHARS]
        while node < len(chars) // 2:
            node *= 2
            if offset >= start + chars[node] and chars[node + 1]:
                start += int(chars[node])
                node += 1
        return node, start

    def _leaf_ends(self, first_leaf: int, offset: int) -> Iterator[tuple[int, int]]:
        for leaf in range(first_leaf, len(self.nodes)):
            offset += int(self.nodes[leaf, _CHARS])
            yield leaf, offset

    def _refill(
        self, first: int, end: int, pre_tokens: Sequence[tuple[int, int]]
    ) -> None:
        """Distribute pre-tokens evenly over leaves `[first, end)`, rebuilding with more leaves on overflow."""
        has_capacity = len(pre_tokens) <= 4 * LEAF_SIZE * (end - first)
        leaf_count = end - first if has_capacity else len(pre_tokens) // LEAF_SIZE
        prefix_sums = np.cumsum([(0, 0), *pre_tokens], axis=0)
        leaves = np.diff(
            prefix_sums[np.arange(leaf_count + 1) * len(pre_tokens) // leaf_count],
            axis=0,
        )
        nodes = self.nodes
        if not has_capacity:
            leaves = np.concatenate(
                [nodes[len(nodes) // 2 : first], leaves, nodes[end:]]
            )
            self.nodes = build_segment_tree(leaves[leaves[:, _CHARS] > 0])
            return
        nodes[first:end] = leaves
        while first > 1:
            first, end = first // 2, (end + 1) // 2
            nodes[first:end] = (
                nodes[2 * first : 2 * end : 2] + nodes[2 * first + 1 : 2 * end : 2]
            )
