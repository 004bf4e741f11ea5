"""Exact substring deduplication using super-k-mer partitioning.

The minimiser of a word window is its three-word phrase with the lowest hash. Identical windows share
a minimiser, as do most adjacent windows. A run of windows with the same minimiser (a super-k-mer) is
shuffled to that minimiser's bucket as a single string, so each word is shuffled about three times
rather than once per window that covers it. Each bucket is then sorted and compared word by word.
Hashes are used only for partitioning, so the result is exact.

Bucket skew is mitigated in three ways:

- Identical strings in a batch are shuffled only for the earliest document; the rest are marked as duplicates.
- Frequent phrases are never minimisers. A window with only frequent phrases is partitioned by its own hash.
- A bucket that is still too large falls back to a Spark aggregation over individual windows.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    split,
    struct,
)

from tallyard.llm.arrays import (
    distinct,
    label_equal_windows,
    is_in,
    is_run_start,
    segment_sums,
    window_hashes,
)
from tallyard.llm.packets import reduce_in_buckets
from tallyard.llm.tasks import (
    Batches,
    Columns,
    limit_batch_size,
    map_batches,
    repartition_small_input,
    store,
    with_computed_columns,
)
from tallyard.llm.words import Words
from tallyard.operators.lookups import look_up

_MINIMISER_WORDS = 3
_MAX_RUN_LENGTH = 256
_MAX_COMMON_PHRASES = 100_000
_COMMON_PHRASE_MIN_DOCUMENTS = 8
_NO_MINIMISER = np.iinfo(np.uint64).max

# A span of `words` words beginning at word offset `start`. `variant` distinguishes texts that share
# an id. A null `text` marks a known duplicate.
_SPAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "variant": pa.int32(),
        "start": pa.int32(),
        "words": pa.int32(),
        "text": pa.binary(),
    }
)
_SPAN_DDL = "doc_id long, variant int, start int, words int, text binary"


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 13,
    bucket_bytes: int = 8 * 1024 * 1024,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller id.

    Windows are matched against the original input. Updates `text`, leaving the rest of it intact, and
    adds `n_words` (before removal), `n_removed` and `removed_spans` (word ranges `[start, end)`).
    Each task sorts about `bucket_bytes` of text at a time. `carry` lists the other input columns to
    pass through (default: all).

    Null, empty and short texts are unchanged, and an exact duplicate becomes empty. Duplicates within
    a document or between rows with the same id are kept. Rows with a null id are unchanged and
    excluded from matching. Empty input returns an empty result.
    """
    duplicates = _find_duplicate_spans(docs, window, bucket_bytes)
    span_list = collect_list(struct("start", "words")).alias("removed_spans")
    # Materialize first: AQE only splits a skewed join key when both sides are plain shuffles.
    spans = store(duplicates.groupBy("doc_id", "variant").agg(span_list))
    docs = docs.drop("removed_spans")
    join_condition = (docs["doc_id"] == spans["doc_id"]) & (
        F.hash(docs["text"]) == spans["variant"]
    )
    docs_with_spans = docs.join(spans, join_condition, "left").select(
        docs["*"], spans["removed_spans"]
    )
    added_schema = "text string, n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>"
    return with_computed_columns(
        docs_with_spans, ["text", "removed_spans"], _remove_spans, added_schema, carry
    )


def _find_duplicate_spans(docs: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return possibly overlapping word spans covering every window that also occurs in an earlier document."""
    if window < 1:
        raise ValueError("A window needs at least one word.")
    valid_docs = docs.select(
        col("doc_id").cast("long"), F.hash("text").alias("variant"), "text"
    ).dropna()
    texts = repartition_small_input(valid_docs, read_from=docs)
    phrase_len = min(_MINIMISER_WORDS, window)
    common_phrases = docs.sparkSession.sparkContext.broadcast(
        _find_common_phrases(texts, phrase_len)
    )
    replication_factor = 1 + 2 * (window - 1) / (window - phrase_len + 2)
    num_buckets = (
        (valid_docs.agg(F.sum(octet_length("text"))).first()[0] or 0)
        * replication_factor
        / bucket_bytes
    )

    def map_fn(batch: pa.RecordBatch) -> tuple[np.ndarray, Columns]:
        return _super_kmers(batch, window, phrase_len, common_phrases.value)

    reduce_fn = partial(
        _find_duplicates_in_bucket, window=window, most_bytes=3 * bucket_bytes
    )
    spans = store(
        reduce_in_buckets(
            texts, map_fn, _SPAN_SCHEMA, num_buckets, reduce_fn, _SPAN_DDL
        )
    )
    duplicates = spans.filter("text IS NULL").drop("text")
    overflow = spans.filter("text IS NOT NULL")
    return (
        duplicates
        if overflow.isEmpty()
        else duplicates.unionByName(_find_duplicates_by_grouping(overflow, window))
    )


def _find_common_phrases(texts: DataFrame, phrase_len: int) -> np.ndarray:
    """Return hashes of up to `_MAX_COMMON_PHRASES` phrases with high document frequency. Affects only partitioning."""

    def count_phrases(batches: Batches) -> Iterator[Columns]:
        for batch in limit_batch_size(batches):
            words = Words(batch["text"])
            hashes = window_hashes(words.hashes(), phrase_len)
            doc_phrases = [
                distinct(hashes[start : max(end - phrase_len + 1, 0)])
                for start, end in pairwise(words.offsets)
            ]
            phrases, doc_counts = np.unique(
                np.concatenate(doc_phrases), return_counts=True
            )
            is_common = doc_counts >= _COMMON_PHRASE_MIN_DOCUMENTS
            yield phrases[is_common].view(np.int64), doc_counts[is_common]

    counts = map_batches(
        texts.select("text"), count_phrases, "phrase long, documents long"
    )
    ranked = (
        counts.groupBy("phrase")
        .agg(F.sum("documents").alias("documents"))
        .orderBy(desc("documents"), "phrase")
    )
    return np.array(
        [row.phrase for row in ranked.take(_MAX_COMMON_PHRASES)], np.int64
    ).view(np.uint64)


def _super_kmers(
    batch: pa.RecordBatch, window: int, phrase_len: int, common_phrases: np.ndarray
) -> tuple[np.ndarray, Columns]:
    """Split sorted documents into super-k-mers and return their partition keys and span columns."""
    batch = batch.filter(
        is_run_start(batch["doc_id"].to_numpy())
        | is_run_start(batch["variant"].to_numpy())
    )
    words = Words(batch["text"])
    starts, row_indices = words.windows(window)
    partition_keys = _minimisers(words.hashes(), window, phrase_len, common_phrases)[
        starts
    ]

    is_span_start = is_run_start(partition_keys) | is_run_start(row_indices)
    is_span_start |= (
        starts - np.maximum.accumulate(starts * is_span_start)
    ) % _MAX_RUN_LENGTH == 0
    first_windows = np.flatnonzero(is_span_start)
    lengths = np.diff(first_windows, append=len(starts)) + window - 1
    starts = starts[first_windows]
    row_indices = row_indices[first_windows]
    partition_keys = partition_keys[first_windows]
    data = words.data.tobytes()
    byte_ranges = zip(
        words.starts[starts].tolist(), words.ends[starts + lengths - 1].tolist()
    )
    strings = pa.array([data[start:end] for start, end in byte_ranges], pa.binary())

    doc_ids = batch["doc_id"].to_numpy()[row_indices]
    is_duplicate = _is_in_earlier_document(
        strings.dictionary_encode().indices.to_numpy(), doc_ids
    )
    candidate_strings = pc.if_else(is_duplicate, pa.scalar(None, pa.binary()), strings)
    spans = (
        doc_ids,
        batch["variant"].take(row_indices),
        starts - words.offsets[row_indices],
        lengths,
        candidate_strings,
    )
    return np.where(is_duplicate, doc_ids.view(np.uint64), partition_keys), spans


def _minimisers(
    word_hashes: np.ndarray, window: int, phrase_len: int, common_phrases: np.ndarray
) -> np.ndarray:
    phrase_hashes = window_hashes(word_hashes, phrase_len)
    phrase_hashes[is_in(phrase_hashes, common_phrases)] = _NO_MINIMISER
    full_hashes = window_hashes(word_hashes, window)
    min_hashes = phrase_hashes[: len(full_hashes)].copy()
    for shift in range(1, window - phrase_len + 1):
        np.minimum(
            min_hashes, phrase_hashes[shift : shift + len(full_hashes)], out=min_hashes
        )
    return np.where(min_hashes == _NO_MINIMISER, full_hashes, min_hashes)


def _is_in_earlier_document(labels: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Flag entries whose label also occurs under a smaller document id."""
    min_doc_ids = np.full(len(labels), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, labels, doc_ids)
    return doc_ids > min_doc_ids[labels]


def _find_duplicates_in_bucket(
    packets: Batches, window: int, most_bytes: int
) -> Iterator[Columns]:
    buffered, buffered_bytes = [], 0
    for packet in packets:
        buffered.append(packet)
        buffered_bytes += packet.nbytes
        if buffered_bytes > most_bytes:
            yield from (batch.columns for batch in chain(buffered, packets))
            return
    spans = pa.concat_batches(buffered)
    yield spans.filter(spans["text"].is_null()).columns

    words = Words(spans["text"])
    starts, row_indices = words.windows(window)
    is_duplicate = _is_in_earlier_document(
        label_equal_windows(words.keys(), starts, window),
        spans["doc_id"].to_numpy()[row_indices],
    )
    row_indices, starts, ends = _merge_ranges(
        row_indices[is_duplicate], starts[is_duplicate], starts[is_duplicate] + window
    )
    starts_in_doc = (
        spans["start"].to_numpy()[row_indices] + starts - words.offsets[row_indices]
    )
    yield spans["doc_id"].take(row_indices), spans["variant"].take(
        row_indices
    ), starts_in_doc, ends - starts, [None] * len(ends)


def _find_duplicates_by_grouping(pieces: DataFrame, window: int) -> DataFrame:
    """Find duplicate windows with a Spark aggregation, for buckets too large for `_find_duplicates_in_bucket`."""
    tokenized = pieces.withColumn("text", split(col("text").cast("string"), r"\s+"))
    windows = tokenized.withColumn(
        "shift", explode(sequence(lit(0), col("words") - window))
    ).select(
        "doc_id",
        "variant",
        (col("start") + col("shift")).alias("start"),
        lit(window).alias("words"),
        array_join(F.slice("text", col("shift") + 1, window), " ").alias("window"),
    )
    min_doc_ids = store(
        windows.groupBy("window").agg(F.min("doc_id").alias("earliest"))
    )
    joined = look_up(windows, min_doc_ids, "window", "inner", row_id="doc_id")
    return joined.filter("doc_id > earliest").drop("window", "earliest")


def _merge_ranges(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each row. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_range_start = is_run_start(row_indices)
    is_range_start[1:] |= starts[1:] > max_ends[:-1]
    return (
        row_indices[is_range_start],
        starts[is_range_start],
        max_ends[np.roll(is_range_start, -1)],
    )


def _remove_spans(texts: pa.Array, pieces: pa.ListArray) -> Columns:
    """Remove each word span with its trailing whitespace, and its leading whitespace if it ends the text."""
    words = Words(texts)
    row_indices = np.repeat(
        np.arange(len(texts)), pieces.value_lengths().fill_null(0).to_numpy()
    )
    starts, lengths = (field.to_numpy() for field in pieces.flatten().flatten())
    starts = starts + words.offsets[row_indices]
    order = np.argsort(starts)
    row_indices, starts, ends = _merge_ranges(
        row_indices[order], starts[order], (starts + lengths)[order]
    )

    at_start = starts == words.offsets[row_indices]
    at_end = ends == words.offsets[row_indices + 1]
    prev_ends = np.where(
        at_start, words.text_offsets[row_indices], words.ends[starts - 1]
    )
    byte_starts = np.where(at_end, prev_ends, words.starts[starts])
    byte_ends = np.where(
        at_end,
        words.text_offsets[row_indices + 1],
        words.starts.take(ends, mode="clip"),
    )
    data = words.data.data
    retained_bytes = b"".join(
        data[start:end]
        for start, end in zip([0, *byte_ends], [*byte_starts, len(data)])
    )

    span_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    offsets = (
        words.text_offsets
        - np.append(0, np.cumsum(byte_ends - byte_starts))[span_offsets]
    )
    cleaned_texts = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(retained_bytes)
    )
    bounds = [
        (bound - words.offsets[row_indices]).astype(np.int32)
        for bound in (starts, ends)
    ]
    spans = pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
    )
    removed_counts = segment_sums(ends - starts, span_offsets)
    return (
        pc.if_else(texts.is_valid(), cleaned_texts, None),
        words.counts,
        removed_counts,
        spans,
    )
