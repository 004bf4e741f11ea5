"""Word shingling, and a prefilter for documents that cannot have a near-duplicate."""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.arrays import distinct, is_run_start, run_bounds, window_hashes
from tallyard.llm.packets import reduce_in_buckets
from tallyard.llm.tasks import Batches, Columns, with_computed_columns
from tallyard.llm.words import Words

_SHINGLES_PER_BUCKET = 1_000_000
_MULTIPLE_OWNERS = 0
# A row is either a (`shingle`, `owner`) posting or, if `shared` > 0, a partial count of the owner's shared shingles.
_POSTINGS_SCHEMA = pa.schema(
    {"shingle": pa.uint32(), "owner": pa.int64(), "shared": pa.int32()}
)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text shorter than `width` words yields a single shingle. A text with no words yields none.
    """
    words = Words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, width)
    return [
        (
            distinct(shingle_hashes[start : end - width + 1])
            if end - start >= width
            else window_hashes(word_hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.offsets.tolist())
    ]


def with_shingles(docs: DataFrame, width: int, carry: list[str]) -> DataFrame:
    """Return the `carry` columns plus a `shingles` column computed from `text`."""

    def compute_shingles(texts: pa.Array) -> Columns:
        return [[shingles.view(np.int64) for shingles in shingle_sets(texts, width)]]

    return with_computed_columns(
        docs, ["text"], compute_shingles, "shingles array<long>", carry
    )


class UniqueShingleFilter:
    """Counts the shingles unique to each set, within a fixed `sample_fraction` of the hash space.

    A shingle unique to one set cannot appear in any intersection, so a set with too many of them
    has no near-duplicate. This rules out most documents in a corpus at far lower cost than a join.
    Every approximation here can only undercount unique shingles, so there are no false negatives.
    """

    def __init__(self, width: int, sample_fraction: float) -> None:
        self._width = width
        self._highest_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def profile(self, docs: DataFrame, carry: list[str]) -> DataFrame:
        """Compute each shingle set's `size`, `set_key`, `owner` (a shorter key) and `screened` (sample size)."""

        def compute_profile(texts: pa.Array) -> Columns:
            sets = shingle_sets(texts, self._width)
            keys = list(map(_set_key, sets))
            return (
                list(map(len, sets)),
                keys,
                list(map(_owner_id, keys)),
                [len(self._screened(s)) for s in sets],
            )

        return with_computed_columns(
            docs,
            ["text"],
            compute_profile,
            "size long, set_key binary, owner long, screened long",
            carry,
        )

    def shared_counts(self, texts: DataFrame, num_sampled_shingles: int) -> DataFrame:
        """Return `shared` per `owner`: an upper bound on how many of its sampled shingles occur in other sets."""
        num_buckets = num_sampled_shingles / _SHINGLES_PER_BUCKET
        counts = reduce_in_buckets(
            texts,
            self._postings,
            _POSTINGS_SCHEMA,
            num_buckets,
            _count_shared,
            "owner long, shared long",
        )
        return counts.groupBy("owner").agg(F.sum("shared").alias("shared"))

    def _screened(self, shingles: np.ndarray) -> np.ndarray:
        return shingles[: shingles.searchsorted(self._highest_hash, "right")]

    def _postings(self, batch: pa.RecordBatch) -> tuple[np.ndarray, Columns]:
        """Emit one posting per distinct sampled shingle, plus per-owner counts of those shared within the batch."""
        samples = {
            _set_key(s): self._screened(s)
            for s in shingle_sets(batch["text"], self._width)
        }
        shingles = np.concatenate(list(samples.values()))
        owners = np.repeat(
            np.array(list(map(_owner_id, samples)), np.int64),
            list(map(len, samples.values())),
        )
        order = np.argsort(shingles)
        is_first = is_run_start(shingles[order])
        is_unique = np.empty(len(order), bool)
        is_unique[order] = is_first & np.roll(is_first, -1)
        shared_shingles = distinct(shingles[~is_unique])
        sharing_owners, counts = np.unique(owners[~is_unique], return_counts=True)

        keys = np.concatenate(
            [shingles[is_unique], shared_shingles, sharing_owners.view(np.uint64)]
        )
        owners = np.concatenate(
            [
                owners[is_unique],
                np.full(len(shared_shingles), _MULTIPLE_OWNERS),
                sharing_owners,
            ]
        )
        shared = np.concatenate([np.zeros(len(keys) - len(counts), np.int64), counts])
        return keys, (keys.astype(np.uint32), owners, shared)


def _count_shared(packets: Batches) -> Iterator[Columns]:
    shingles, owners, shared = (
        column.to_numpy() for column in pa.concat_batches(list(packets))
    )
    yield owners[shared > 0], shared[shared > 0]
    postings = np.flatnonzero(shared == 0)
    postings = postings[np.argsort(shingles[postings])]
    bounds = run_bounds(shingles[postings])
    owners = owners[postings]
    has_multiple_owners = np.minimum.reduceat(
        owners, bounds[:-1]
    ) != np.maximum.reduceat(owners, bounds[:-1])
    sharing_owners = owners[np.repeat(has_multiple_owners, np.diff(bounds))]
    yield sharing_owners, np.ones_like(sharing_owners)


def _set_key(shingles: np.ndarray) -> bytes:
    return hashlib.sha256(shingles).digest()[:16]


def _owner_id(set_key: bytes) -> int:
    """Derive a 64-bit id from the set key. It is always odd, so it never collides with `_MULTIPLE_OWNERS`."""
    return int.from_bytes(set_key[:8], signed=True) | 1
