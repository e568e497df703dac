"""Group near-duplicates by SimHash fingerprint, using vantage-point trees for exact Hamming distance search."""

import math
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, pmod, struct, xxhash64

from viewtide.llm.corpus import (
    DOCUMENT_KEYS,
    select_keyed_text,
    utf8_bytes,
    nest_documents,
)
from viewtide.llm.tasks import map_groups, map_texts, ship_library
from viewtide.llm.vantage import VantagePointTree
from viewtide.operators.graph import connected_components
from viewtide.operators.joins import lookup_join
from viewtide.session import materialize

_HALF_MASKS = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)
_SAMPLE_PER_SHARD = 16
_LEAF_SIZE = 128
_QUERY_BATCH_SIZE = 2048
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for fingerprinting texts and matching near-duplicates.

    ``shard_size`` and ``max_sample`` affect only how the work is partitioned, never the result. Fingerprints are split
    into shards of about ``shard_size`` by trees fitted on a sample of at most ``max_sample`` fingerprints.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    shard_size: int = 20_000
    max_sample: int = 1_000_000

    def fingerprint(self, text: bytes) -> int:
        """Return the SimHash: the bits set in over half of the text's XXH64 shingle hashes, counting duplicates."""
        words = text.lower().split()
        shingle_length = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_length))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little"
        )


def near_duplicate_groups(
    docs: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (its connected component's lowest id).

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A text with fewer than
    ``shingle_words`` words forms one shingle. A null or blank text has fingerprint zero, which is matched like any
    other. Every row produces a result, including duplicates. Rows with a null id are matched normally but can't supply
    the ``component_id``, so it is null for a group of only such rows. Empty input returns no rows.
    """
    fingerprints, groups = _group_by_fingerprint(docs, simhash)
    component_ids = groups.select(
        "fingerprint", col("keeper.doc_id").alias("component_id")
    )
    return lookup_join(fingerprints, component_ids, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by :func:`near_duplicate_groups`.

    The row with the lowest id is kept, with null ids sorted last. Ties are broken by text checksum.
    """
    _, groups = _group_by_fingerprint(docs, simhash)
    representatives = groups.filter("holds_keeper").select(
        "keeper.doc_id", "keeper.version"
    )
    # Deduplicate and join on the same column so that the texts are shuffled only once. A semi join would be
    # pushed down below the deduplication and defeat this.
    join_key = concat_ws(":", *DOCUMENT_KEYS).alias("identity")
    distinct_docs = (
        nest_documents(docs).select(join_key, "document").dropDuplicates(["identity"])
    )
    return distinct_docs.join(representatives.select(join_key), "identity").select(
        "document.*"
    )


def find_hamming_edges(
    fingerprints: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return (``source``, ``target``) edges between distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``max_distance``. Such a pair differs by at most
    half that distance in one of its 32-bit halves, so each half is sharded by its own tree. Far fewer fingerprints
    cross shard boundaries than with one tree over all bits, and a large cluster that shares one half is split by the
    other. Within a shard, a second tree finds every matching pair. Pairs are merged immediately with union-find, so a
    dense cluster never emits all of them.
    """
    spark = fingerprints.sparkSession
    ship_library(spark)
    count = max(fingerprints.count(), 1)
    shard_count = max(
        math.ceil(count / simhash.shard_size), spark.sparkContext.defaultParallelism
    )
    sample_size = min(shard_count * _SAMPLE_PER_SHARD, simhash.max_sample)
    sample_df = fingerprints.select("fingerprint").filter(
        pmod(xxhash64("fingerprint"), count) < sample_size
    )
    sample = _get_unsigned_fingerprints(sample_df.limit(sample_size).toArrow())
    trees = spark.sparkContext.broadcast(
        [VantagePointTree(sample, _SAMPLE_PER_SHARD, mask) for mask in _HALF_MASKS]
    )

    def route_batches(batches):
        for batch in batches:
            yield _route_to_shards(
                _get_unsigned_fingerprints(batch), trees.value, simhash.max_distance
            )

    routed = fingerprints.select("fingerprint").mapInArrow(
        route_batches, "shard long, fingerprint long, resident boolean"
    )
    link_shard = partial(_link_shard, max_distance=simhash.max_distance)
    return map_groups(routed, ["shard"], link_shard, "source long, target long")


def _group_by_fingerprint(
    docs: DataFrame, simhash: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return every row's fingerprint, and the group representative (``keeper``) for each distinct fingerprint."""
    fingerprint = map_texts(
        docs.sparkSession,
        partial(_compute_fingerprints, simhash=simhash),
        "long",
        col("text"),
    )
    fingerprints = materialize(
        select_keyed_text(docs, utf8_bytes()).select(
            *DOCUMENT_KEYS, fingerprint.alias("fingerprint")
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEYS)
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = materialize(find_hamming_edges(distinct_fingerprints, simhash))
    components = connected_components(
        distinct_fingerprints.select(col("fingerprint").alias("node")), edges
    )
    members = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("keeper"))
    groups = lookup_join(members, representatives, ["component"], "inner")
    return fingerprints, groups.select(
        "fingerprint", "keeper", (col("first") == col("keeper")).alias("holds_keeper")
    )


def _compute_fingerprints(texts: list[bytes], simhash: SimHashConfig) -> pa.Array:
    return pa.array(
        np.fromiter(map(simhash.fingerprint, texts), np.uint64).view(np.int64)
    )


def _get_unsigned_fingerprints(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _route_to_shards(
    points: np.ndarray, trees: list[VantagePointTree], max_distance: int
) -> pa.RecordBatch:
    assignments = [
        (
            np.full(len(members), leaf * len(trees) + tree_index),
            points[members],
            np.arange(len(members)) < resident_count,
        )
        for tree_index, tree in enumerate(trees)
        for leaf, members, resident_count in tree.route(
            points, np.ones(len(points), bool), max_distance
        )
    ]
    shards, fingerprints, is_resident = map(np.concatenate, zip(*assignments))
    return pa.record_batch(
        {
            "shard": shards,
            "fingerprint": fingerprints.view(np.int64),
            "resident": is_resident,
        }
    )


def _link_shard(shard: pa.Table, max_distance: int) -> pa.Table:
    """Link each fingerprint to the smallest fingerprint in its connected component within the shard."""
    shard = shard.sort_by("fingerprint")
    points = _get_unsigned_fingerprints(shard)
    is_resident = shard["resident"].to_numpy()
    roots = np.arange(len(points))
    for _, members, resident_count in VantagePointTree(
        points[is_resident], _LEAF_SIZE
    ).route(points, is_resident, max_distance):
        for start in range(0, len(members), _QUERY_BATCH_SIZE):
            queries = members[start : start + _QUERY_BATCH_SIZE]
            candidates = members[:resident_count]
            matches = np.flatnonzero(
                np.bitwise_count(points[queries, None] ^ points[candidates])
                <= max_distance
            )
            _union(
                roots,
                queries[matches // resident_count],
                candidates[matches % resident_count],
            )
    roots = _find_roots(roots, np.arange(len(points)))
    non_roots = np.flatnonzero(roots != np.arange(len(points)))
    return pa.table(
        {
            "source": points[non_roots].view(np.int64),
            "target": points[roots[non_roots]].view(np.int64),
        }
    )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the root of each node in a union-find forest, applying path compression in place."""
    roots = parents[nodes]
    while (parents[roots] != roots).any():
        roots = parents[nodes] = parents[roots]
    return roots


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (unmerged := left != right).any():
        left = _find_roots(parents, left[unmerged])
        right = _find_roots(parents, right[unmerged])
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
