"""Near-duplicate detection with bottom-k MinHash sketches.

1. Sketching: hash every shingle with a single hash function and keep each document's k smallest values.
   Documents with identical shingle sets are collapsed to one representative.
2. Prefix filtering: an inverted index on sketch values finds candidates. Two sketches with enough overlap must
   share one of their rarest values, so only those are indexed, which keeps boilerplate out of the posting lists.
3. Blocking: candidate pairs are never materialized as rows. Each document is assigned to one bounded-size cell
   and replicated, as a ``visitor``, to the cells of its candidates. Each cell processes its visitors in batches.
4. Verification: sketches are shuffled first, and the union-sketch estimate prunes most candidates. Full sets are
   joined only for the rest, to compute exact Jaccard similarity. A cell emits star edges instead of all matches.

Before step 3, documents in long posting lists are compared within random blocks. This connects a very large
cluster of near duplicates at linear cost, so its members need not be replicated to each other's cells.

Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than a shingle forms
one shingle. Texts that are null or have no words, and rows with a null id, never match. Rows that share
an id are treated as one document, which has the matches of all its texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    log2,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from millwright.llm.batches import (
    Batches,
    batch_by_key,
    slice_by_bytes,
    iter_run_bounds,
    to_arrays,
    to_list_array,
)
from millwright.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from millwright.llm.corpus import id_as_long, sparse_join, select_texts
from millwright.llm.scratch import Materializer, scratch_tables
from millwright.llm.sketches import SimilarityRule, Sets
from millwright.operators.joins import lookup_join, salted_join
from millwright.session import (
    materialize,
    ensure_min_partitions,
    get_shuffle_partitions,
)

_SHINGLE_SET_SCHEMA = "doc_id long, n_shingles long, digest binary, values array<long>"
_TILE_SCHEMA = "tile long, host boolean, guest boolean, node long"
_TEXT_BATCH_BYTES = 1 << 21
_ROWS_PER_BATCH = 128


def near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    cell_rows: int = 128,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each input row.

    ``cell_rows`` sets the size of the comparison blocks and does not affect the result.
    """
    texts = ensure_min_partitions(select_texts(docs, id_col, text_col))
    with scratch_tables(docs.sparkSession) as persist:
        sketched = persist(
            texts.mapInArrow(
                partial(_compute_shingles, rule, rule.sketch_size), _SHINGLE_SET_SCHEMA
            )
        )
        is_eligible = (col("n_shingles") > 0) & col("doc_id").isNotNull()
        digest_groups = sketched.filter(is_eligible).groupBy("digest")
        digest_groups = digest_groups.agg(
            F.min("doc_id").alias("first"), count("*").alias("members")
        )
        doc_nodes = lookup_join(
            sketched,
            persist(digest_groups.filter("members > 1").drop("members")),
            ["digest"],
        )
        doc_nodes = doc_nodes.withColumn(
            "node", coalesce(when(is_eligible, col("first")), "doc_id")
        )
        sketches = doc_nodes.filter(is_eligible & (col("node") == col("doc_id")))
        candidates = persist(_select_rarest_values(sketches, rule, cell_rows, persist))
        ids = candidates.select(col("node").alias("doc_id"))
        sets = sparse_join(texts, ids, ["doc_id"], "left_semi").mapInArrow(
            partial(_compute_shingles, rule, None), _SHINGLE_SET_SCHEMA
        )
        sketches, sets = persist(
            _select_node_values(sparse_join(sketched, ids, ["doc_id"], "left_semi"))
        ), persist(_select_node_values(sets))

        def find_edges(assignments: DataFrame) -> DataFrame:
            prefiltered = _join_tile_values(
                _build_tiles(assignments, cell_rows, persist), sketches
            ).mapInArrow(partial(_filter_by_estimate, rule), _TILE_SCHEMA)
            return persist(
                _join_tile_values(prefiltered.distinct(), sets).mapInArrow(
                    partial(_verify_candidates, rule), EDGE_SCHEMA
                )
            )

        initial_components = connected_components(
            find_edges(_assign_random_blocks(candidates, cell_rows)), persist
        )
        edges = find_edges(
            _assign_candidate_cells(candidates, initial_components, cell_rows, persist)
        )
        labeled = lookup_join(
            doc_nodes,
            connected_components(edges.union(initial_components), persist),
            ["node"],
        )
        component = coalesce("root", "node")
        is_canonical = col("doc_id").eqNullSafe(component)
        return materialize(
            labeled.select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                is_canonical.alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate the input, keeping the smallest id in each cluster of near duplicates."""
    duplicate_ids = (
        near_duplicates(docs, rule, id_col=id_col, text_col=text_col)
        .filter("NOT kept")
        .select("doc_id")
    )
    rows = docs.select(
        struct("*").alias("row"), id_as_long(docs, id_col).alias("doc_id")
    )
    return sparse_join(rows, duplicate_ids, ["doc_id"], "left_anti").select("row.*")


def _compute_shingles(
    rule: SimilarityRule, retained: int | None, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_bytes(batches, "content", _TEXT_BATCH_BYTES):
        sets = [rule.shingles(text) for text in batch["content"].to_pylist()]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(values) for values in sets],
                "digest": [xxhash.xxh3_128_digest(values) for values in sets],
                "values": to_list_array([values[:retained] for values in sets]),
            }
        )


def _select_node_values(sets: DataFrame) -> DataFrame:
    return sets.select(col("doc_id").alias("node"), "values").distinct()


def _select_rarest_values(
    sketches: DataFrame, rule: SimilarityRule, cell_rows: int, persist: Materializer
) -> DataFrame:
    """Return documents with enough shared values to be candidates, and the ``rarest`` values to index them by.

    Values are sorted by log2 frequency bucket and then by value, so near duplicates usually have the same smallest
    indexed value. Documents in a long posting list also get their two smallest ``common`` values.
    """
    min_overlap = ceil(size("values") * rule.lowest_estimate()).cast("int")
    postings = sketches.select("node", min_overlap.alias("needed"), "values")
    postings = postings.select("node", "needed", explode("values").alias("value"))
    frequencies = persist(postings.groupBy("value").count().filter("count > 1"))
    shared = salted_join(postings, frequencies, ["value"], "inner").groupBy("node")
    entry = struct(ceil(log2("count")).alias("rarity"), "value", "count")
    shared = shared.agg(
        F.min("needed").alias("needed"), collect_set(entry).alias("lists")
    )
    slack = size("lists") - col("needed")
    candidates = shared.filter(slack >= 0).withColumn(
        "rarest", F.slice(sort_array("lists"), 1, slack + 1)
    )
    long_lists = F.filter("lists", lambda entry: entry["count"] > cell_rows)
    by_value = sort_array(
        transform(long_lists, lambda entry: entry.dropFields("rarity"))
    )
    common = when(array_max("rarest.count") > cell_rows, F.slice(by_value, 1, 2))
    return candidates.select(
        "node", col("rarest.value").alias("rarest"), common.alias("common")
    )


def _assign_to_cell(df: DataFrame, *key_cols: Column | str, visitor: bool) -> DataFrame:
    return df.select(
        xxhash64(*key_cols).alias("cell"), lit(visitor).alias("visitor"), "node"
    )


def _assign_random_blocks(candidates: DataFrame, cell_rows: int) -> DataFrame:
    """Assign each document in a long posting list to up to two random blocks, whose overlap connects a cluster."""
    block = pmod(xxhash64("value", "node"), ceil(col("count") / cell_rows))
    return _assign_to_cell(
        candidates.select("node", inline("common")), "value", block, visitor=False
    )


def _assign_candidate_cells(
    candidates: DataFrame, components: DataFrame, cell_rows: int, persist: Materializer
) -> DataFrame:
    """Assign cells so that any two documents in a posting list share one, unless they are already connected.

    A document's blocking key (``home``) is its smallest indexed value, or its component if that is larger than a cell.
    Large blocks are split into several cells. When two blocks share a posting list, the smaller block's documents
    in that list are replicated to the larger block.
    """
    sizes = components.groupBy("root").count().filter(col("count") >= cell_rows)
    large_roots = persist(sizes.select("root"))
    members = lookup_join(components, large_roots, ["root"], "left_semi").unionByName(
        large_roots.withColumn("node", col("root"))
    )
    block_key = coalesce("root", array_min("rarest"))
    keyed = candidates.join(members, "node", "left").withColumns(
        {"connected": col("root").isNotNull(), "name": block_key}
    )
    keyed = persist(keyed.select("node", "rarest", "connected", "name"))
    keyed = lookup_join(
        keyed,
        persist(keyed.groupBy("connected", "name").count()),
        ["connected", "name"],
        "inner",
    )
    keyed = keyed.select(
        "node", "rarest", struct("connected", "count", "name").alias("home")
    )

    def last_cell_index(block_col: str) -> Column:
        return ceil(col(block_col)["count"] / cell_rows) - 1

    primary = keyed.withColumn(
        "part", pmod(xxhash64("node"), last_cell_index("home") + 1)
    )
    intra_block = primary.filter(
        ~col("home.connected") & (col("part") < last_cell_index("home"))
    )
    intra_block = intra_block.withColumn(
        "part", explode(sequence(col("part") + 1, last_cell_index("home")))
    )
    postings = keyed.select("node", "home", explode("rarest").alias("value"))
    value_blocks = persist(
        postings.select("value", col("home").alias("host")).distinct()
    )
    cross_block = (
        salted_join(postings, value_blocks, ["value"], "inner")
        .filter("home < host")
        .select("node", "host")
        .distinct()
    )
    cross_block = cross_block.withColumn(
        "part", explode(sequence(lit(0), last_cell_index("host")))
    )
    replicas = _assign_to_cell(intra_block, "home", "part", visitor=True).union(
        _assign_to_cell(cross_block, "host", "part", visitor=True)
    )
    return _assign_to_cell(primary, "home", "part", visitor=False).union(replicas)


def _build_tiles(
    assignments: DataFrame, cell_rows: int, persist: Materializer
) -> DataFrame:
    """Split each cell into bounded-size tiles, in which every ``host`` row is compared with every ``guest`` row.

    A cell's primary rows are hosts in all its tiles and guests in the first. Each replica (``visitor``) is a
    guest in exactly one tile.
    """
    assignments = persist(assignments)
    is_replica = col("visitor")
    tile_counts = (
        assignments.filter(is_replica)
        .groupBy("cell")
        .agg(ceil(count("*") / cell_rows).alias("turns"))
    )
    assignments = lookup_join(
        assignments, persist(tile_counts.filter("turns > 1")), ["cell"]
    ).fillna({"turns": 1})
    hashed_tile = array(pmod(xxhash64("cell", "node"), "turns"))
    all_tiles = sequence(lit(0), col("turns") - 1)
    assignments = assignments.withColumn(
        "turn", explode(when(is_replica, hashed_tile).otherwise(all_tiles))
    )
    roles = [
        (~is_replica).alias("host"),
        (is_replica | (col("turn") == 0)).alias("guest"),
    ]
    return assignments.select(xxhash64("cell", "turn").alias("tile"), *roles, "node")


def _join_tile_values(tiles: DataFrame, values: DataFrame) -> DataFrame:
    joined = tiles.join(values.hint("merge"), "node").select(*tiles.columns, "values")
    return joined.repartition(
        get_shuffle_partitions(tiles.sparkSession), "tile"
    ).sortWithinPartitions("tile")


def _find_matching_pairs(
    batches: Batches, predicate: Callable[[Sets, Sets], np.ndarray]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each batch of tiles with the row indices of the host-guest pairs that satisfy ``predicate``."""
    for tiles in batch_by_key(batches, "tile", _ROWS_PER_BATCH):
        values, pairs = to_arrays(tiles["values"]), [np.zeros((2, 0), np.int64)]
        role_masks = [
            tiles[role].to_numpy(zero_copy_only=False) for role in ("host", "guest")
        ]
        for start, end in iter_run_bounds(tiles["tile"].to_numpy()):
            left_rows, right_rows = (
                start + np.flatnonzero(mask[start:end]) for mask in role_masks
            )
            if len(right_rows) and end - start > 1:
                left, right = predicate(
                    [values[row] for row in left_rows],
                    [values[row] for row in right_rows],
                ).nonzero()
                pairs.append([left_rows[left], right_rows[right]])
        pairs = np.concatenate(pairs, axis=1)
        yield tiles, pairs[:, pairs[0] != pairs[1]]


def _filter_by_estimate(
    rule: SimilarityRule, batches: Batches
) -> Iterator[pa.RecordBatch]:
    threshold = rule.lowest_estimate()
    for tiles, pairs in _find_matching_pairs(
        batches, lambda left, right: rule.estimates(left, right) >= threshold
    ):
        yield tiles.drop_columns("values").take(np.unique(pairs))


def _verify_candidates(
    rule: SimilarityRule, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for tiles, pairs in _find_matching_pairs(batches, rule.confirms):
        yield to_star_edges(*tiles["node"].to_numpy()[pairs])
