"""Incremental token counting that avoids re-encoding whole documents after edits.

`count_tokens` encodes a corpus once and adds a small segment tree for each text. When the tree is
stored with the corpus, `apply_edits` can update counts after a redaction or correction by
re-encoding only the pre-tokens around each edit.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
)

from tallyard.llm.tasks import (
    Columns,
    repartition_small_input,
    store,
    with_computed_columns,
)
from tallyard.llm.token_tree import LEAF_SIZE, TokenTree, build_segment_tree
from tallyard.llm.tokens import split_into_chunks, broadcast_tokenizer


def count_tokens(
    docs: DataFrame, rank_file: str | None = None, carry: Sequence[str] | None = None
) -> DataFrame:
    """Add `n_tokens`, the length of each text's byte-level BPE encoding, and its `token_tree`.

    See `encode_texts` for `rank_file` and `carry`. A null or empty text has 0 tokens. Rows are
    counted independently, regardless of id. Empty input returns an empty result.
    """
    tokenizer = broadcast_tokenizer(docs, rank_file)

    def build_token_trees(texts: pa.Array) -> Columns:
        chunks, offsets = split_into_chunks(texts)
        char_counts = pc.utf8_length(chunks.view(pa.large_string())).to_numpy()
        sizes = np.column_stack([char_counts, tokenizer.value.count(chunks)])
        trees = [
            build_segment_tree(
                np.add.reduceat(sizes[start:end], np.arange(0, end - start, LEAF_SIZE))
            )
            for start, end in pairwise(offsets.tolist())
        ]
        return [tree[1, 1] for tree in trees], [tree.ravel() for tree in trees]

    return with_computed_columns(
        repartition_small_input(docs),
        ["text"],
        build_token_trees,
        "n_tokens long, token_tree array<int>",
        carry,
    )


def apply_edits(
    docs: DataFrame,
    edits: DataFrame,
    rank_file: str | None = None,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Apply edits to the output of `count_tokens` or `apply_edits`, which must use the same `rank_file`.

    Each edit replaces code points `[start, end)` of document `doc_id` with `replacement`. Offsets are
    zero-based and refer to the text before any edit. Updates `text`, `n_tokens` and `token_tree`, and
    adds `token_change` and `reencoded_chars`.

    Ranges are clipped to the text. Overlapping ranges are removed once and all their replacements are
    inserted, ordered by start, end and replacement. Edits are deduplicated. A null `end` inserts, a
    null `replacement` deletes, and edits with a null `start` or unknown id are ignored. Edits apply to
    every row with a matching id; a null text is treated as empty when edited.
    """
    tokenizer = broadcast_tokenizer(docs, rank_file)
    start = col("start").cast("long")
    edit = struct(
        start.alias("start"),
        greatest(start, col("end").cast("long")).alias("end"),
        coalesce("replacement", lit("")).alias("replacement"),
    )
    # Pass the edits under an output column's name to avoid colliding with an input column.
    sorted_edits = sort_array(collect_set(edit)).alias("token_change")
    # Materialize first: AQE only splits a skewed join key when both sides are plain shuffles.
    edits_by_doc = store(
        edits.dropna(subset=["doc_id", "start"]).groupBy("doc_id").agg(sorted_edits)
    )
    docs_with_edits = docs.drop("token_change").join(edits_by_doc, "doc_id", "left")

    def apply_batch_edits(
        texts: pa.Array, trees: pa.ListArray, edit_lists: pa.ListArray
    ) -> Columns:
        rows = []
        for text, nodes, doc_edits in zip(
            texts.to_pylist(), trees.to_numpy(False), edit_lists.to_pylist()
        ):
            tree = TokenTree(text or "", nodes.reshape(-1, 2).copy(), tokenizer.value)
            tokens_before = tree.tokens
            for clipped_edit in reversed(_clip_edits(doc_edits or [], len(tree.text))):
                tree.replace(*clipped_edit)
            edited_text = tree.text if doc_edits else text
            rows.append(
                (
                    edited_text,
                    tree.tokens,
                    tree.nodes.ravel(),
                    tree.tokens - tokens_before,
                    tree.reencoded_chars,
                )
            )
        return list(map(list, zip(*rows)))

    added_schema = "text string, n_tokens long, token_tree array<int>, token_change long, reencoded_chars long"
    return with_computed_columns(
        docs_with_edits,
        ["text", "token_tree", "token_change"],
        apply_batch_edits,
        added_schema,
        carry,
    )


def _clip_edits(edits: list[dict], length: int) -> list[tuple[int, int, str]]:
    """Clip sorted edits to the text bounds and trim any overlap with earlier edits."""
    clipped, cursor = [], 0
    for edit in edits:
        start, cursor = (
            min(max(edit[bound], cursor), length) for bound in ("start", "end")
        )
        clipped.append((start, cursor, edit["replacement"]))
    return clipped
