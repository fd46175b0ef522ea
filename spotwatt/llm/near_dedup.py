"""Near-duplicate clustering with MinHash LSH, sequential Bayesian verification and a final exact Jaccard check.

Candidate pairs are never materialized, since a cluster of n near duplicates has O(n^2) of them. Instead, documents are
partitioned into *cells* of bounded size, where a task verifies candidates and emits only edges that merge components.

1. Documents with identical shingle sets collapse into one node. Only nodes that share an LSH bucket are compared.
2. Nodes are grouped by ``home``, a nearby node with a low id. Most clusters have one home and fit in one cell. Larger
   home groups are hash-partitioned into cells twice, independently, which connects a very large cluster at linear cost.
3. A bucket is resolved if all its members were in one cell or are now in one component. Members of the remaining
   buckets are compared block by block, so no candidate is missed. Block pairs within one large component are skipped.

The cost is therefore quadratic only among documents that share buckets but remain in different components.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from spotwatt.llm.batches import (
    Columns,
    derive_columns,
    list_array,
    map_groups,
    lengths_to_offsets,
)
from spotwatt.llm.components import NODE, ROOT, connected_components
from spotwatt.llm.corpus import (
    DOC_ID,
    DOC_KEY,
    TEXT,
    select_keyed_texts,
    null_safe_join,
    select_deduplicated_by_keys,
    settle,
    limit_duplicates,
)
from spotwatt.llm.minhash import SimilarityConfig

DOCUMENTS_PER_CELL = 256

# When sizing cells, a document contributes one unit of weight per this many shingles, rounded up.
_SHINGLES_PER_WEIGHT = 2048


def find_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    documents_per_cell: int = DOCUMENTS_PER_CELL,
) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``component_id`` (the minimum id in its component) and ``kept`` flag.

    Texts with no words match nothing and are kept. The same applies to rows with a null id, whose ``component_id`` is
    null. Rows that share an id belong to one component, and duplicate rows are compared only once. Empty input
    produces empty output.

    Args:
        documents_per_cell: Approximate number of documents a task compares at a time. Does not affect the result.
    """
    schema = "n_shingles long, set_digest binary, buckets array<long>"
    sketches = settle(
        derive_columns(
            select_keyed_texts(documents), partial(_compute_sketches, config), schema
        )
    )
    eligible = sketches.filter((col("n_shingles") > 0) & col(DOC_ID).isNotNull())
    nodes = settle(
        eligible.groupBy("set_digest").agg(
            F.min(DOC_ID).alias(NODE),
            ceil(first("n_shingles") / _SHINGLES_PER_WEIGHT).alias("weight"),
            first("buckets").alias("buckets"),
        )
    )
    texts = limit_duplicates(
        select_keyed_texts(documents), eligible.select(*DOC_KEY), most=1
    ).select(DOC_ID, TEXT)
    similarity_edges = _build_similarity_edges(texts, nodes, config, documents_per_cell)
    exact_matches = eligible.join(
        nodes.select("set_digest", col(NODE).alias(ROOT)), "set_digest"
    )
    exact_edges = exact_matches.filter(col(DOC_ID) != col(ROOT)).select(
        col(DOC_ID).alias(NODE), ROOT
    )
    roots = connected_components(similarity_edges.union(exact_edges)).withColumnRenamed(
        NODE, DOC_ID
    )
    return sketches.join(roots, DOC_ID, "left").select(
        *DOC_KEY,
        "n_shingles",
        coalesce(ROOT, DOC_ID).alias("component_id"),
        col(ROOT).isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all input columns, for each document that :func:`find_near_duplicates` keeps."""
    return select_deduplicated_by_keys(
        documents, find_near_duplicates(documents, config).filter("kept")
    )


def _build_similarity_edges(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig, capacity: int
) -> DataFrame:
    """Return verified ``node`` to ``root`` edges with the same connectivity as all similar candidate pairs."""
    entries = nodes.select(NODE, explode("buckets").alias("bucket"), "weight")
    collisions = (
        entries.groupBy("bucket")
        .agg(F.min(NODE).alias("home"), count("*").alias("size"))
        .filter("size > 1")
    )
    entries = settle(entries.join(settle(collisions.drop("size")), "bucket"))
    home_groups = _assign_home_groups(entries, capacity)
    members = settle(texts.withColumnRenamed(DOC_ID, NODE).join(home_groups, NODE))

    def find_edges(cells: DataFrame) -> DataFrame:
        cells = cells.select("cell", "side", NODE, ROOT, TEXT)
        return map_groups(
            cells,
            ["cell"],
            partial(_find_cell_edges, config),
            f"{NODE} long, {ROOT} long",
        )

    salted = members.withColumn(
        "deal", explode(sequence(lit(1), least("parts", lit(2))))
    )
    cell = array("home", "deal", pmod(xxhash64(NODE, "deal"), "parts"))
    home_edges = connected_components(
        find_edges(salted.withColumns({"cell": cell, "side": lit(0), ROOT: col(NODE)}))
    )

    assignments = home_groups.join(home_edges, NODE, "left").withColumn(
        ROOT, coalesce(ROOT, NODE)
    )
    comparisons = _pending_group_comparisons(
        entries.select("bucket", NODE), assignments, capacity
    )
    return home_edges.union(
        find_edges(
            comparisons.join(members.select(NODE, TEXT), NODE).transform(
                _assign_comparison_cells
            )
        )
    )


def _required_cell_count(capacity: int) -> Column:
    """Return an aggregate expression for the number of cells a group of nodes needs."""
    return least(ceil(F.sum("weight") / capacity), count("*")).alias("parts")


def _assign_home_groups(entries: DataFrame, capacity: int) -> DataFrame:
    """Assign each node a ``home`` by following the minimum-id neighbour twice, and add its cell count as ``parts``."""
    first_hop = entries.groupBy(NODE).agg(
        F.min("home").alias("neighbour"), F.max("weight").alias("weight")
    )
    second_hop = first_hop.select(
        col(NODE).alias("neighbour"), col("neighbour").alias("home")
    )
    home_groups = null_safe_join(first_hop, second_hop, ["neighbour"]).drop("neighbour")
    return settle(
        null_safe_join(
            home_groups,
            home_groups.groupBy("home").agg(_required_cell_count(capacity)),
            ["home"],
        )
    )


def _pending_group_comparisons(
    entries: DataFrame, assignments: DataFrame, capacity: int
) -> DataFrame:
    """Return each node in an unresolved bucket with its ``own`` group and every ``other`` group left to compare.

    Each large component forms one group. All other nodes are grouped by ``home``.
    """
    size_flags = assignments.groupBy(ROOT).agg(
        (F.sum("weight") > capacity / 2).alias("connected")
    )
    labelled_nodes = null_safe_join(assignments, size_flags, [ROOT]).withColumns(
        {
            "label": when(col("connected"), col(ROOT)).otherwise(col("home")),
            "whole": col("parts") == 1,
        }
    )
    cell_counts = labelled_nodes.groupBy("connected", "label").agg(
        _required_cell_count(capacity)
    )
    own_group = struct("connected", "label", "parts").alias("own")
    labelled_nodes = null_safe_join(
        labelled_nodes.drop("parts"), cell_counts, ["connected", "label"]
    )

    entries = entries.join(
        settle(labelled_nodes.select(NODE, ROOT, "home", "whole", own_group)), NODE
    )
    is_single_cell = bool_and("whole") & (F.min("home") == F.max("home"))
    bucket_status = entries.groupBy("bucket").agg(
        (is_single_cell | (F.min(ROOT) == F.max(ROOT))).alias("settled")
    )
    entries = settle(
        null_safe_join(
            entries, bucket_status.filter(~col("settled")), ["bucket"], "left_semi"
        )
    )

    bucket_groups = entries.select("bucket", col("own").alias("other")).distinct()
    is_redundant = (col("own") == col("other")) & (col("own.connected") | col("whole"))
    return (
        null_safe_join(entries, bucket_groups, ["bucket"])
        .filter(~is_redundant)
        .select(NODE, ROOT, "own", "other")
        .distinct()
    )


def _assign_comparison_cells(comparisons: DataFrame) -> DataFrame:
    """Replicate each node to one cell per block of the other group. Each cell is keyed by its pair of blocks."""

    def block_key(group_col: str, part: Column) -> Column:
        return array(
            col(f"{group_col}.connected").cast("long"), f"{group_col}.label", part
        )

    exploded = comparisons.withColumn(
        "other_part", explode(sequence(lit(0), col("other.parts") - 1))
    )
    own = block_key("own", pmod(xxhash64(NODE), "own.parts"))
    other = block_key("other", col("other_part"))
    side = when(own < other, -1).when(own > other, 1).otherwise(0)
    return exploded.withColumns(
        {"cell": concat(least(own, other), greatest(own, other)), "side": side}
    )


def _compute_sketches(config: SimilarityConfig, texts: pa.Array) -> Columns:
    shingle_sets = config.shingle_sets(texts)
    buckets = config.buckets(config.signatures(shingle_sets))
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "set_digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        "buckets": list_array(
            buckets.ravel(), np.arange(len(shingle_sets) + 1) * config.bands
        ),
    }


def _find_cell_edges(config: SimilarityConfig, cell: pa.RecordBatch) -> Columns:
    """Return edges that merge the components of similar pairs in a cell.

    Pairs with the same nonzero ``side`` are skipped because they are handled in another cell.
    """
    initial_roots = cell[ROOT].to_numpy()
    sides = cell["side"].to_numpy()
    shingle_sets = config.shingle_sets(cell[TEXT])
    signatures = config.signatures(shingle_sets)
    buckets = config.buckets(signatures)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    unique_shingles, codes = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    encoded_sets = np.split(codes, lengths_to_offsets(sizes)[1:-1])
    query_mask = np.zeros(len(unique_shingles), bool)

    roots = initial_roots.copy()
    nonempty = np.flatnonzero(sizes)
    for offset, query in enumerate(nonempty[:-1], 1):
        candidates = nonempty[offset:]
        candidates = candidates[
            (roots[candidates] != roots[query]) & (sides[candidates] == -sides[query])
        ]
        candidates = candidates[(buckets[candidates] == buckets[query]).any(axis=1)]
        candidates = config.survivors(signatures, query, candidates)
        if len(candidates):
            query_mask[encoded_sets[query]] = True
            hits = query_mask[
                np.concatenate([encoded_sets[candidate] for candidate in candidates])
            ]
            query_mask[encoded_sets[query]] = False
            overlaps = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            to_merge = roots[
                np.append(
                    candidates[
                        config.reached(overlaps, sizes[query], sizes[candidates])
                    ],
                    query,
                )
            ]
            roots[np.isin(roots, to_merge)] = to_merge.min()
    return {
        NODE: initial_roots[initial_roots != roots],
        ROOT: roots[initial_roots != roots],
    }
