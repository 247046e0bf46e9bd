"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Exact duplicates are collapsed first. Texts that share an LSH band of their BagMinHash signatures are candidates.
No candidate pair is dropped, regardless of bucket size, but the pairs are never materialised:

1. Compare each text with the hub (smallest node id) of each of its buckets. This resolves groups of true
   duplicates in linear time.
2. In buckets that still span multiple clusters, prune texts with too many unique shingles to reach the threshold.
   This resolves buckets that only share boilerplate, also in linear time.
3. Compare the remaining texts across clusters in bounded-size tiles. Each tile returns only a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillmark.llm import arrays, bag_minhash
from tillmark.llm.batching import limit_arrow_batch_size
from tillmark.llm.columns import fingerprint, named, text_or_empty, unpack_row, pack_row
from tillmark.llm.components import NODE_ROOT_SCHEMA, connected_components
from tillmark.llm.skew import salted_join
from tillmark.operators.joins import prefilter_by_keys
from tillmark.sources.scratch import materialize

MAX_BATCH_BYTES = 2**19
# Minimum cost per text, however short: signature memory (in bytes) and comparison time (in shingles).
LEAST_BYTES, LEAST_LOAD = 2048, 256


@dataclass(frozen=True)
class DedupConfig:
    """Configuration for near-duplicate detection.

    With the defaults, the LSH false negative rate is 6 in 100,000 at the threshold and negligible at similarity 0.9.
    A tile holds two parts of about ``part_shingles`` shingles each.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_slots: int = 6
    part_shingles: int = 2**18


def classes(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: DedupConfig = DedupConfig(),
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``class_id`` (the smallest id in its cluster) and ``class_size``.

    Two texts share an edge if the Jaccard similarity of their shingle multisets is at least the threshold, and each
    connected component is a cluster. The full text is lowercased and split into words on whitespace.

    A text shorter than a shingle becomes a single shingle, and all texts without words, including nulls, form one
    cluster. Clustering depends only on the text: duplicate rows are all returned and counted, and ids may be
    duplicated or null. Other columns are ignored, and empty input returns no rows.
    """
    docs, texts = _cluster_documents(documents, id_column, text_column, settings)
    aggs = [
        F.min("id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        count("*").alias("size"),
    ]
    cluster_stats = materialize(texts.groupBy("root").agg(*aggs))
    with_stats = salted_join(texts, cluster_stats, "root", spread_by="digest")
    by_digest = materialize(
        with_stats.select(
            "digest", "class_id", "class_size", col("copies").alias("size")
        )
    )
    members = salted_join(
        docs.select("id", "digest", "node"), by_digest, "digest", spread_by="node"
    )
    return members.select(col("id").alias("doc_id"), "class_id", "class_size")


def deduplicate_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: DedupConfig = DedupConfig(),
) -> DataFrame:
    """Keep exactly one row per cluster (see ``classes``), choosing the smallest id and preserving all columns."""
    _, texts = _cluster_documents(documents, id_column, text_column, settings)
    first = F.min(struct(col("id").isNull(), "id", "digest")).alias("first")
    keys = (
        texts.groupBy("root")
        .agg(first)
        .select(fingerprint(col("first.id"), F.hex("first.digest")).alias("key"))
    )
    join_key = fingerprint(
        named(id_column), F.hex(fingerprint(text_or_empty(named(text_column))))
    )
    packed_docs = documents.select(pack_row(), join_key.alias("key")).dropDuplicates(
        ["key"]
    )
    return unpack_row(packed_docs.join(keys, "key", "left_semi"), {})


def _cluster_documents(
    documents: DataFrame, id_column: str, text_column: str, settings: DedupConfig
) -> list[DataFrame]:
    """Return all rows with their ``digest``, and distinct texts with min ``id``, ``copies`` and cluster ``root``."""
    limit_arrow_batch_size(documents.sparkSession)
    corpus = documents.select(
        named(id_column).alias("id"), text_or_empty(named(text_column)).alias("text")
    )
    corpus = corpus.withColumn("digest", fingerprint(col("text")))
    # Materialise so that node ids stay stable across task retries.
    docs = materialize(
        _compute_lsh_buckets(corpus, settings).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    aggs = [
        F.min("node").alias("node"),
        F.min("id").alias("id"),
        count("*").alias("copies"),
    ]
    texts = materialize(
        docs.groupBy("digest").agg(
            *aggs, *[F.first(c).alias(c) for c in ("load", "buckets")]
        )
    )

    members = _bucket_members(texts)
    bags = _shingle_candidates(
        corpus,
        texts.select("digest", "node").join(members, "node", "left_semi"),
        settings,
    )
    roots = connected_components(
        _find_duplicate_edges(_build_hub_tiles(members, settings), bags, settings)
    )
    large_buckets = members.filter(col("size") > 2).join(roots, "node", "left")
    unresolved = _get_split_bucket_members(
        large_buckets.select(
            "bucket", "node", "load", coalesce("root", "node").alias("root")
        )
    )
    if not unresolved.isEmpty():
        unmatchable = _find_unmatchable_nodes(
            bags.join(unresolved, "node", "left_semi"), settings
        )
        unresolved = _get_split_bucket_members(
            unresolved.join(unmatchable, "node", "left_anti")
        )
    if not unresolved.isEmpty():
        roots = connected_components(
            _find_duplicate_edges(
                _build_bucket_tiles(unresolved, settings), bags, settings
            ).union(roots)
        )
    clustered_texts = texts.join(roots, "node", "left")
    return [
        docs,
        clustered_texts.select(
            "digest", "id", "copies", coalesce("root", "node").alias("root")
        ),
    ]


def _compute_lsh_buckets(corpus: DataFrame, settings: DedupConfig) -> DataFrame:
    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.text_batch_slices(
                batch["text"], MAX_BATCH_BYTES, LEAST_BYTES
            ):
                bags = bag_minhash.build_shingle_multisets(
                    batch["text"][chunk], settings.shingle_words
                )
                signatures = bag_minhash.compute_signatures(
                    bags, settings.bands * settings.band_slots
                )
                hashes = bag_minhash.band_hashes(signatures, settings.bands)
                buckets = pa.ListArray.from_arrays(
                    np.arange(len(hashes) + 1) * settings.bands, hashes.ravel()
                )
                load = pa.array(np.maximum(bags.totals, LEAST_LOAD))
                yield batch[chunk].drop_columns("text").append_column(
                    "load", load
                ).append_column("buckets", buckets)

    return corpus.mapInArrow(
        assign_buckets,
        f"{corpus.drop('text').schema.toDDL()}, load long, buckets array<long>",
    )


def _bucket_members(texts: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``load`` for multi-text buckets, with each bucket's ``hub`` and ``size``."""
    entries = texts.select(explode("buckets").alias("bucket"), "node", "load")
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("size")
    )
    return materialize(
        salted_join(
            entries,
            materialize(buckets.filter(col("size") > 1)),
            "bucket",
            spread_by="node",
        )
    )


def _shingle_candidates(
    corpus: DataFrame, candidates: DataFrame, settings: DedupConfig
) -> DataFrame:
    """Recompute shingles for the candidates only, since shingles take more storage than the text."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.text_batch_slices(batch["text"], MAX_BATCH_BYTES):
                bags = bag_minhash.build_shingle_multisets(
                    batch["text"][chunk], settings.shingle_words
                )
                yield pa.record_batch(
                    {"node": batch["node"][chunk], "units": bags.units()}
                )

    candidates = materialize(candidates)
    prefiltered = prefilter_by_keys(
        corpus.select("digest", "text"), candidates, ["digest"], candidates.count()
    )
    candidate_texts = (
        prefiltered.dropDuplicates(["digest"])
        .join(candidates, "digest")
        .select("node", "text")
    )
    return materialize(
        candidate_texts.mapInArrow(compute_shingles, "node long, units array<long>")
    )


def _build_hub_tiles(members: DataFrame, settings: DedupConfig) -> DataFrame:
    """Build tiles that pair each hub, marked as the ``probe``, with a bounded subset of the texts in its buckets."""
    hub_edges = materialize(
        members.filter(col("node") != col("hub"))
        .select("hub", "node", "load")
        .distinct()
    )
    num_parts = ceil(F.sum("load") / settings.part_shingles).alias("parts")
    hub_stats = materialize(
        hub_edges.groupBy("hub").agg(num_parts, count("*").alias("size"))
    )
    tile_id = xxhash64("hub", pmod(xxhash64("node"), "parts"))
    tiled_edges = salted_join(hub_edges, hub_stats, "hub", spread_by="node").withColumn(
        "tile", tile_id
    )
    endpoints = explode(create_map("node", lit(False), "hub", lit(True))).alias(
        "node", "probe"
    )
    return (
        tiled_edges.select("tile", endpoints).distinct().withColumn("root", col("node"))
    )


def _get_split_bucket_members(members: DataFrame) -> DataFrame:
    """Return members of multi-cluster buckets, with the ``main`` cluster and the load inside and outside it."""
    members = materialize(members.select("bucket", "node", "load", "root"))
    cluster_loads = members.groupBy("bucket", "root").agg(
        F.sum("load").alias("load"), count("*").alias("size")
    )
    bucket_stats = cluster_loads.groupBy("bucket").agg(
        F.max(struct("load", "root"))["root"].alias("main"),
        F.max("load").alias("main_load"),
        (F.sum("load") - F.max("load")).alias("other_load"),
        F.sum("size").alias("size"),
    )
    split_buckets = materialize(bucket_stats.filter(col("other_load") > 0))
    return materialize(salted_join(members, split_buckets, "bucket", spread_by="node"))


def _find_unmatchable_nodes(bags: DataFrame, settings: DedupConfig) -> DataFrame:
    """Find nodes whose shingle overlap with the union of all other bags is too small to reach the threshold."""
    shingles = bags.select(
        "node", size("units").alias("weight"), explode("units").alias("unit")
    )
    doc_freqs = shingles.groupBy("unit").agg(
        count("*").alias("n"), *[F.min(c).alias(c) for c in ("node", "weight")]
    )
    unshared = doc_freqs.filter(col("n") == 1).groupBy("node", "weight").count()
    return unshared.filter(
        (col("weight") - col("count")) / col("weight") < settings.threshold
    ).select("node")


def _build_bucket_tiles(members: DataFrame, settings: DedupConfig) -> DataFrame:
    """Split each bucket into parts and build tiles pairing each part outside the main cluster with every other."""
    n_other, n_main = (
        ceil(col(load) / settings.part_shingles) for load in ("other_load", "main_load")
    )
    is_other = col("root") != col("main")
    salt = xxhash64("node")
    return (
        members.withColumn(
            "part",
            when(is_other, pmod(salt, n_other)).otherwise(n_other + pmod(salt, n_main)),
        )
        .withColumn(
            "facing",
            explode(
                sequence(
                    lit(0), when(is_other, n_other + n_main).otherwise(n_other) - 1
                )
            ),
        )
        .filter(col("facing") != col("part"))
        .withColumn(
            "tile",
            xxhash64("bucket", least("part", "facing"), greatest("part", "facing")),
        )
        .select("tile", "node", is_other.alias("probe"), "root")
    )


def _find_duplicate_edges(
    tile_members: DataFrame, bags: DataFrame, settings: DedupConfig
) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingle_lists = tile["units"].combine_chunks()
        bag_sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
        encoded = shingle_lists.flatten().dictionary_encode()
        shingle_ids = encoded.indices.to_numpy().astype(np.int64)
        offsets = arrays.lengths_to_offsets(bag_sizes)
        roots, edges = tile["root"].to_numpy().copy(), []
        for probe in np.flatnonzero(tile["probe"].to_numpy()):
            in_probe = np.zeros(len(encoded.dictionary), bool)
            in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = True
            overlaps = np.add.reduceat(
                in_probe.take(shingle_ids), offsets[:-1], dtype=np.int32
            )
            is_match = (
                overlaps / (bag_sizes + bag_sizes[probe] - overlaps)
                >= settings.threshold
            )
            matched_roots = np.unique(roots[is_match & (roots != roots[probe])])
            edges += [(root, roots[probe]) for root in matched_roots]
            roots[np.isin(roots, matched_roots)] = roots[probe]
        return pa.table(
            dict(zip(("node", "root"), np.array(edges, np.int64).reshape(-1, 2).T))
        )

    return (
        tile_members.join(bags, "node")
        .groupBy("tile")
        .applyInArrow(find_tile_edges, NODE_ROOT_SCHEMA)
    )
