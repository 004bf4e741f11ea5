"""Exact Jaccard similarity self-join on word shingles, and near-duplicate removal.

1. Identical shingle sets are deduplicated, and sets that cannot match any other are filtered out.
2. The heavy-light join adds each remaining set to the posting lists of its signatures.
3. Sets that share a posting list are candidates. Candidate pairs are never materialised, because a
   large near-duplicate cluster has too many. Instead, sets are grouped into families by their
   longest posting list, and families that share a list are split into tiles of bounded size, within
   which tasks compute intersection sizes.

For connected components, a linear first pass over a chain of overlapping tiles connects most of
each family. Only the candidates that remain disconnected are then compared exhaustively.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyard.llm import heavy_light
from tallyard.llm.set_tiles import (
    find_links_in_tiles,
    estimate_set_load,
    count_matches_in_tiles,
    num_chunks_for_load,
    find_star_edges_in_tiles,
)
from tallyard.llm.shingles import UniqueShingleFilter, with_shingles
from tallyard.llm.tasks import repartition_small_input, store
from tallyard.operators.frames import broadcast_if_small
from tallyard.operators.graphs import connected_components
from tallyard.operators.keyed import first_per_key
from tallyard.operators.lookups import look_up, salted_join

# Checking this multiple of the unique shingles a matching set may have is enough to rule out most sets.
_SCREENING_MARGIN = 1.6


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least `percent` percent.

    A document's set holds its distinct n-grams of `shingle_words` words, with A-Z lower-cased,
    compared by 64-bit hash. A shorter document has a single shingle. Sets with at least `boundary`
    shingles are treated as heavy. The boundary defaults to the lowest-cost value and never affects
    the result.

    Text that is null or has no words yields an empty set and matches nothing. Rows with a null id
    also match nothing. Rows sharing an id are separate documents. Empty input gives empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        percent: int = 75,
        boundary: int | None = None,
    ) -> None:
        if not 50 < percent <= 100 or shingle_words < 1:
            raise ValueError(
                "The similarity must be over 50 and at most 100 percent, on shingles of a word or more."
            )
        self._docs = docs
        self._width = shingle_words
        self._percent = percent
        self._given_boundary = boundary
        self._screen = UniqueShingleFilter(
            shingle_words, _SCREENING_MARGIN * (1 - percent / 100)
        )
        self._texts = repartition_small_input(
            docs.select(*_row_key(), "text"), read_from=docs
        )

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` (smallest id in the connected component) per input row."""
        return self._labelled_rows.select(
            "doc_id", col("size").alias("n_shingles"), "component_id"
        )

    def membership(self) -> DataFrame:
        """Return `doc_id` and `representative_id` (smallest id with an identical set) per input row."""
        return self._rows_with(self._classes, "representative_id").select(
            "doc_id", "representative_id"
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of representatives as `left_id`, `right_id`, `intersection` and `union`.

        Unlike `components`, this is quadratic in the size of a near-duplicate cluster.
        """
        matches = find_links_in_tiles(self._all_candidates, self._percent)
        links = store(
            matches.withColumns(
                {"a": least("a", "b"), "b": greatest("a", "b")}
            ).distinct()
        )
        for side in ("a", "b"):
            ids = self._sets.select(
                col("set_id").alias(side), col("doc_id").alias(f"{side}_id")
            )
            links = links.join(ids, side)
        id_columns = least("a_id", "b_id").alias("left_id"), greatest(
            "a_id", "b_id"
        ).alias("right_id")
        return links.select(*id_columns, "intersection", "union")

    def link_counts(self) -> DataFrame:
        """Return `doc_id` and `n_links` (number of other rows it matches) per input row.

        Links are counted within tiles and never materialised as rows. Unlike `components`, this
        still compares every pair of distinct sets in a near-duplicate cluster.
        """
        near = count_matches_in_tiles(self._all_candidates, self._percent).groupBy(
            col("node").alias("set_id")
        )
        near = near.agg(F.sum("partners").alias("partners")).join(
            self._sets.select("set_id", "set_key"), "set_id"
        )
        exact = self._classes.filter("count > 1").select(
            "set_key", (col("count") - 1).alias("partners")
        )
        match_counts = exact.union(near.select(*exact.columns))
        totals = store(
            match_counts.groupBy("set_key").agg(F.sum("partners").alias("n_links"))
        )
        joined = look_up(self._rows, totals, "set_key", "left", row_id="doc_id")
        n_links = coalesce(when(col("doc_id").isNotNull(), col("n_links")), lit(0))
        return joined.select("doc_id", n_links.alias("n_links"))

    def survivors(self) -> DataFrame:
        """Return the full input rows with the smallest id in each component, deduplicated by id and text."""
        representatives = self._labelled_rows.filter(
            col("doc_id").eqNullSafe(col("component_id"))
        )
        retained_keys = store(
            representatives.select(struct("doc_id", "variant").alias("key")).distinct()
        )
        rows = self._docs.select(
            struct("*").alias("row"), struct(*_row_key()).alias("key")
        )
        return (
            first_per_key(rows, ["key"], ["key"])
            .join(retained_keys, "key", "left_semi")
            .select("row.*")
        )

    @cached_property
    def boundary(self) -> int:
        """The minimum size at which a set scans posting lists instead of enumerating subsets."""
        return (
            heavy_light.choose_heavy_threshold(self._prefixes)
            if self._given_boundary is None
            else self._given_boundary
        )

    @cached_property
    def _rows(self) -> DataFrame:
        return store(self._screen.profile(self._texts, carry=["doc_id", "variant"]))

    @cached_property
    def _classes(self) -> DataFrame:
        """One row per distinct non-empty shingle set."""
        valid_rows = self._rows.filter("size > 0 AND doc_id IS NOT NULL")
        distinct_sets = valid_rows.groupBy("set_key", "owner", "size", "screened").agg(
            F.min("doc_id").alias("representative_id"),
            min_by("variant", "doc_id").alias("variant"),
            count("*").alias("count"),
        )
        return store(distinct_sets)

    @cached_property
    def _sets(self) -> DataFrame:
        """The distinct sets that pass the unique-shingle filter, with their shingles and row counts (`copies`)."""
        shared = self._screen.shared_counts(
            self._texts, self._rows.agg(F.sum("screened")).first()[0] or 0
        )
        n_unique = col("screened") - coalesce("shared", lit(0))
        eligible = self._classes.join(shared, "owner", "left").filter(
            100 * n_unique <= (100 - self._percent) * col("size")
        )
        key = struct(col("representative_id").alias("doc_id"), "variant").alias("key")
        set_info = store(
            eligible.select(key, "set_key", "size", col("count").alias("copies"))
        )
        texts = self._docs.select(struct(*_row_key()).alias("key"), "text").join(
            broadcast_if_small(set_info), "key"
        )
        deduplicated = first_per_key(texts, ["key"], ["size"]).select(
            "key.doc_id", "set_key", "size", "copies", "text"
        )
        sets = with_shingles(
            deduplicated, self._width, carry=["doc_id", "set_key", "size", "copies"]
        )
        return store(sets.withColumn("set_id", monotonically_increasing_id()))

    @cached_property
    def _prefixes(self) -> DataFrame:
        return heavy_light.build_prefixes(self._sets, self._percent)

    @cached_property
    def _entries(self) -> DataFrame:
        """The postings of signatures shared by multiple sets, with the posting list length as `count`."""
        signatures = heavy_light.build_signatures(
            self._prefixes, self._percent, self.boundary
        )
        counts = store(signatures.groupBy("signature").count().filter("count > 1"))
        return store(
            salted_join(
                signatures,
                counts,
                "signature",
                "inner",
                row_id="set_id",
                key_counts=counts,
            )
        )

    @cached_property
    def _homes(self) -> DataFrame:
        """Each candidate set's `load` and most frequent signature (`home`), which near-duplicates usually share."""
        top_signature = F.max(struct("count", "signature"))["signature"]
        assignments = self._entries.groupBy(
            "set_id", estimate_set_load(col("size")).alias("load")
        ).agg(top_signature.alias("home"))
        return store(assignments)

    @cached_property
    def _all_candidates(self) -> DataFrame:
        """Tiles covering every candidate pair, including pairs that are already transitively connected."""
        assignments = self._homes.withColumns(
            {"node": col("set_id"), "core": lit(None).cast("long")}
        )
        return self._with_shingles(self._tiles_of_candidates(assignments), "family")

    @cached_property
    def _labelled_rows(self) -> DataFrame:
        assignments = self._homes.withColumn("node", col("set_id"))
        assignments = self._contracted(assignments, _build_chained_tiles(assignments))
        assignments = self._contracted(
            assignments, self._tiles_of_candidates(_with_largest_component(assignments))
        )
        members = store(assignments.join(self._sets.drop("shingles"), "set_id"))
        min_id = F.min("doc_id").alias("component_id")
        components = store(
            members.groupBy("node").agg(min_id, count("*").alias("count"))
        )
        linked = look_up(
            members, components, "node", "inner", row_id="set_id", key_counts=components
        )
        duplicates = self._classes.filter("count > 1").select(
            "set_key", col("representative_id").alias("doc_id")
        )
        labels = (
            duplicates.union(linked.select("set_key", "component_id"))
            .groupBy("set_key")
            .agg(min_id)
        )
        return self._rows_with(store(labels), "component_id")

    def _rows_with(self, set_labels: DataFrame, label_col: str) -> DataFrame:
        """Join each input row to its set's label, falling back to the row's own id."""
        labels = set_labels.select("set_key", label_col)
        joined = look_up(self._rows, labels, "set_key", "left", row_id="doc_id")
        return joined.withColumn(
            label_col, when(col("doc_id").isNotNull(), coalesce(label_col, "doc_id"))
        )

    def _contracted(self, assignments: DataFrame, tiles: DataFrame) -> DataFrame:
        """Assign the same `node` to all sets connected by links within the tiles."""
        components = store(
            connected_components(
                find_star_edges_in_tiles(self._with_shingles(tiles), self._percent)
            )
        )
        joined = look_up(assignments, components, "node", "left", row_id="set_id")
        return store(
            joined.withColumn("node", coalesce("component", "node")).drop("component")
        )

    def _with_shingles(self, tiles: DataFrame, *extra_cols: str) -> DataFrame:
        assignments = store(
            tiles.select("set_id", "tile", "is_host", "is_guest", "node", *extra_cols)
        )
        return self._sets.select("set_id", "shingles", "copies").join(
            broadcast_if_small(assignments), "set_id"
        )

    def _tiles_of_candidates(self, assignments: DataFrame) -> DataFrame:
        """Build tiles covering every candidate pair, except pairs with the same non-null `core`.

        A family is the group of sets with the same `home` and `core`. Each family (the host side) is
        compared with all families no larger than it that share a posting list (the guest side).
        """
        members = assignments.withColumn("family", xxhash64("home", "core"))
        loads = store(
            members.groupBy("family").agg(
                F.sum("load").alias("family_load"), count("*").alias("count")
            )
        )
        members = store(
            look_up(
                members,
                loads.drop("count"),
                "family",
                "inner",
                row_id="set_id",
                key_counts=loads,
            )
        )
        family_pairs = store(
            _find_candidate_family_pairs(
                self._entries.join(broadcast_if_small(members), "set_id")
            )
        )
        chunk_counts = family_pairs.groupBy("host").agg(
            num_chunks_for_load(F.max("host_load")).alias("host_pieces"),
            num_chunks_for_load(F.sum("guest_load")).alias("guest_pieces"),
        )
        host_side = chunk_counts.withColumns(
            {"family": col("host"), "is_host": lit(True)}
        )
        guest_families = family_pairs.select(
            "host", col("guest").alias("family"), lit(False).alias("is_host")
        )
        guest_side = guest_families.join(chunk_counts, "host")
        joined = look_up(
            members,
            store(host_side.unionByName(guest_side)),
            "family",
            "inner",
            "set_id",
            key_counts=loads,
        )

        is_host = col("is_host")
        chunk = pmod(
            xxhash64("set_id"),
            when(is_host, col("host_pieces")).otherwise(col("guest_pieces")),
        )
        n_other_chunks = when(is_host, col("guest_pieces")).otherwise(
            col("host_pieces")
        )
        replicated = joined.withColumn(
            "other", explode(sequence(lit(0), n_other_chunks - 1))
        )
        tile = when(is_host, xxhash64("host", chunk, "other")).otherwise(
            xxhash64("host", "other", chunk)
        )
        return replicated.withColumns({"tile": tile, "is_guest": ~is_host})


def _row_key() -> list[Column]:
    """Return the composite row key: `doc_id` and a text hash (`variant`) to distinguish texts sharing an id."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("variant"),
    ]


def _build_chained_tiles(assignments: DataFrame) -> DataFrame:
    """Split each `home` group into chunks and build a tile from each pair of consecutive chunks."""
    chunk_counts = store(
        assignments.groupBy("home").agg(
            num_chunks_for_load(F.sum("load")).alias("pieces"),
            count("*").alias("count"),
        )
    )
    chunk = pmod(xxhash64("set_id"), "pieces")
    last_tile = col("pieces") - 2
    tile_indices = array_distinct(
        array(
            *(greatest(least(chunk - offset, last_tile), lit(0)) for offset in (0, 1))
        )
    )
    joined = look_up(
        assignments,
        chunk_counts,
        "home",
        "inner",
        row_id="set_id",
        key_counts=chunk_counts,
    )
    replicated = joined.withColumn("link", explode(tile_indices))
    return replicated.withColumns(
        {"tile": xxhash64("home", "link"), "is_host": lit(True), "is_guest": lit(True)}
    )


def _with_largest_component(assignments: DataFrame) -> DataFrame:
    """Add `core`, equal to `node` for sets in the largest component of their `home` group and null otherwise."""
    largest = F.max(struct("count", "node"))["node"].alias("largest")
    group_stats = store(
        assignments.groupBy("home", "node")
        .count()
        .groupBy("home")
        .agg(largest, F.sum("count").alias("count"))
    )
    joined = look_up(
        assignments,
        group_stats,
        "home",
        "inner",
        row_id="set_id",
        key_counts=group_stats,
    )
    return joined.select(
        *assignments.columns,
        when(col("node") == col("largest"), col("node")).alias("core"),
    )


def _find_candidate_family_pairs(postings: DataFrame) -> DataFrame:
    """Return the family pairs that contain candidates, including self-pairs, with `guest` no larger than `host`."""
    family_postings = postings.groupBy(
        "signature", "family", "family_load", "core"
    ).agg(
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        F.max("probes").alias("probes"),
    )
    join_condition = expr(
        """host.signature = guest.signature
        AND (host.family_load, host.family) >= (guest.family_load, guest.family)
        AND (host.core = guest.core) IS NOT TRUE
        AND (host.probes OR guest.probes) AND host.size <= guest.reach AND guest.size <= host.reach"""
    )
    pairs = family_postings.alias("host").join(
        family_postings.alias("guest"), join_condition
    )
    columns = "host.family", "host.family_load", "guest.family", "guest.family_load"
    return (
        pairs.select(*columns)
        .toDF("host", "host_load", "guest", "guest_load")
        .distinct()
    )
