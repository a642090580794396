"""Near-duplicate detection by a multi-index Hamming join over b-bit MinHash signatures.

1. Group documents with identical shingle sets and use the lowest id as each group's representative.
2. Index each signature by its :class:`HammingIndex` keys. Documents that share a key form candidate groups
   (*neighbourhoods*), so any two signatures within the index radius have a group in common.
3. Verify candidate pairs within the radius on their full shingle sets. Tasks emit one link per document, not all pairs.
4. Compute connected components over the links.

Each neighbourhood is partitioned into *slices* of bounded size, and its most central document is replicated to every
slice. Documents that link to this centre are connected through it, so a large near-duplicate cluster takes linear work.
Each remaining document is sent, as a *visitor*, to the slices that could contain a match until it too is connected to
the centre. No cross-slice link is lost, and documents that only share boilerplate are not sent to other slices.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tapeline.llm.arrays import sizes_to_offsets
from tapeline.llm.frames import (
    map_batches,
    deduplicate_by_id,
    map_texts,
    iter_row_blocks,
    to_utf8_bytes,
    workspace,
)
from tapeline.llm.minhash import SYMBOL_DTYPE, HammingIndex, shingle_sets
from tapeline.operators.components import connected_components
from tapeline.storage.scratch import materialize

SLICE = ["neighbourhood", "slice"]
SHINGLE = ["neighbourhood", "shingle"]
# Growth factor for the number of slices searched in each cross-slice pass.
WIDENING = 16


class SimilarityConfig(NamedTuple):
    """Two texts match if the Jaccard similarity of their ``words``-word shingle sets is at least ``percent`` percent.

    With the default index, the false negative rate for a pair at exactly 80 percent is four in a million.
    """

    words: int = 5
    percent: int = 80
    index: HammingIndex = HammingIndex()


class SliceMember(NamedTuple):
    """A document in a slice. ``root`` is the id of a document it is known to be connected to, or its own id.

    ``party`` batches the visitors from ``WIDENING`` source slices. A slice processes each batch separately.
    """

    neighbourhood: int
    slice: int
    party: int
    doc_id: int
    centre: int
    root: int
    visiting: bool
    shingles: np.ndarray
    signature: np.ndarray


def near_duplicate_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    slice_shingles: int = 2**17,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (the lowest connected id) and ``kept`` flag.

    Only the lowest id in each component is kept. Null texts and texts without words match nothing. For duplicate ids,
    the row whose text sorts last is used. Rows with a null id are kept and have no component. Other columns are
    ignored. ``slice_shingles`` bounds the work per task and does not affect the result.
    """
    return _compute_components(
        deduplicate_by_id(docs.select("doc_id", "text")), similarity, slice_shingles
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    slice_shingles: int = 2**17,
) -> DataFrame:
    """Return the input rows that :func:`near_duplicate_components` marks as kept, unchanged."""
    docs = deduplicate_by_id(docs)
    duplicates = _compute_components(docs, similarity, slice_shingles).filter(
        ~col("kept")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _compute_components(
    docs: DataFrame, similarity: SimilarityConfig, slice_shingles: int
) -> DataFrame:
    if similarity.index.miss_chance(similarity.percent / 100) > 0.01:
        raise ValueError(
            f"the radius of {similarity.index} is too small for {similarity.percent} percent"
        )
    texts = docs.select(col("doc_id").cast("long"), "text")
    with workspace(docs.sparkSession) as persist_result:
        sketches = materialize(_compute_sketches(texts, similarity))
        sketch_aggs = [first(name).alias(name) for name in ("n_shingles", "signature")]
        representatives = materialize(
            sketches.dropna()
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
        )

        assignments = _assign_slices(
            _build_candidate_groups(representatives, similarity.index),
            representatives,
            similarity.index,
            slice_shingles,
        )
        residents = materialize(assignments.join(texts, "doc_id"))
        links = materialize(
            _link(
                residents.withColumns({"root": col("doc_id"), "party": lit(0)}),
                similarity,
            )
        )
        multi_slice = residents.filter(col("slices") > 1)
        if not multi_slice.isEmpty():
            with_roots = multi_slice.filter("doc_id != centre").join(
                links.drop("party", "centre"), [*SLICE, "doc_id"]
            )
            links = reduce(
                DataFrame.union,
                _link_across_slices(materialize(with_roots), similarity),
                links,
            )
        edge_cols = greatest("doc_id", "root").alias("node"), least(
            "doc_id", "root"
        ).alias("root")
        roots = connected_components(
            materialize(links.filter("doc_id != root").select(*edge_cols).distinct())
        )

        representative_roots = representatives.join(
            roots, col("doc_id") == col("node"), "left"
        )
        labels = materialize(
            representative_roots.select(
                "digest", coalesce("root", "doc_id").alias("least")
            )
        )
        component = when(col("doc_id").isNotNull(), coalesce("least", "doc_id"))
        result_cols = component.alias("component_id"), component.eqNullSafe(
            col("doc_id")
        ).alias("kept")
        return persist_result(
            sketches.join(labels, "digest", "left").select(
                "doc_id", "n_shingles", *result_cols
            )
        )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute ``n_shingles``, ``signature`` and ``digest`` (a 128-bit hash of the shingle set, or null if empty)."""

    def sketch_block(block):
        sets = shingle_sets(block, similarity.words)
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ],
            "signature": [
                signature.tobytes() for signature in similarity.index.signatures(sets)
            ],
        }

    sketch_col = map_texts(
        sketch_block, "n_shingles long, digest binary, signature binary", "text"
    )
    return texts.select("doc_id", sketch_col.alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _build_candidate_groups(
    representatives: DataFrame, index: HammingIndex
) -> DataFrame:
    """Return ``neighbourhood`` and ``doc_id`` rows such that documents sharing an index key share a neighbourhood.

    ``company`` sums the sizes of the buckets that put the document in the group, so it is highest for central ones.
    """

    def enumerate_keys(batches):
        for batch in (
            full_batch.slice(start, 1024)
            for full_batch in batches
            for start in range(0, len(full_batch), 1024)
        ):
            signatures = np.frombuffer(
                b"".join(batch["signature"].to_pylist()), SYMBOL_DTYPE
            ).reshape(-1, index.length)
            keys = index.keys(signatures)
            yield {
                "key": keys.ravel(),
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), keys.shape[1]),
            }

    postings = map_batches(
        representatives.select("doc_id", "signature"),
        enumerate_keys,
        "key long, doc_id long",
    )
    buckets = postings.groupBy("key").agg(
        F.min("doc_id").alias("leader"), count("*").alias("company")
    )
    centrality = F.sum("company").alias("company")
    collisions = postings.join(materialize(buckets.filter("company > 1")), "key")
    members = materialize(collisions.groupBy("leader", "doc_id").agg(centrality))
    # Near-duplicates collide on many keys, with different leaders. Reassign each leader's entire group to the lowest
    # leader of any of its members, so that each text is shuffled to roughly one neighbourhood.
    min_leaders = materialize(
        members.groupBy("doc_id").agg(F.min("leader").alias("home"))
    )
    leader_groups = materialize(
        members.join(min_leaders, "doc_id")
        .groupBy("leader")
        .agg(F.min("home").alias("neighbourhood"))
    )
    return (
        members.join(leader_groups, "leader")
        .groupBy("neighbourhood", "doc_id")
        .agg(centrality)
    )


def _assign_slices(
    candidate_groups: DataFrame,
    representatives: DataFrame,
    index: HammingIndex,
    slice_shingles: int,
) -> DataFrame:
    """Hash-partition each neighbourhood into ``slices`` based on its size, replicating its ``centre`` to all of them."""
    members = materialize(
        candidate_groups.join(representatives.select("doc_id", "n_shingles"), "doc_id")
    )
    slice_plans = members.groupBy("neighbourhood").agg(
        least(
            ceil(F.sum(col("n_shingles") + index.length) / slice_shingles),
            count("*") - 1,
        ).alias("slices"),
        min_by("doc_id", struct(-col("company"), "doc_id")).alias("centre"),
    )
    hashed_slice = array(pmod(xxhash64("doc_id"), col("slices")))
    slice_ids = when(
        col("doc_id") == col("centre"), sequence(lit(0), col("slices") - 1)
    ).otherwise(hashed_slice)
    with_plans = members.join(materialize(slice_plans), "neighbourhood")
    return with_plans.select(
        "neighbourhood",
        explode(slice_ids).alias("slice"),
        "slices",
        "doc_id",
        "n_shingles",
        "centre",
    )


def _link(
    residents: DataFrame,
    similarity: SimilarityConfig,
    visitors: DataFrame | None = None,
) -> DataFrame:
    """Update each member's ``root`` by comparing a slice's residents with its visitors if given, else with each other."""

    def verify_candidates(batches):
        rows = []
        for _, members in groupby(
            _iter_members(batches, similarity), lambda member: member[:3]
        ):
            members = list(members)
            rows += [
                (*member[:5], root)
                for member, root in zip(
                    members, _union_similar_members(members, similarity).tolist()
                )
            ]
            if len(rows) >= 10_000:
                yield dict(zip(SliceMember._fields, zip(*rows)))
                rows = []
        if rows:
            yield dict(zip(SliceMember._fields, zip(*rows)))

    def to_members(df: DataFrame, is_visitor: bool) -> DataFrame:
        text = to_utf8_bytes("text").alias("text")
        return df.select(
            *SLICE,
            "party",
            "doc_id",
            "centre",
            "root",
            lit(is_visitor).alias("visiting"),
            text,
        )

    members = to_members(residents, False)
    if visitors is not None:
        members = members.union(to_members(visitors, True))
    partitioned = members.repartition(*SLICE, "party").sortWithinPartitions(
        *SLICE, "party", "visiting", "doc_id"
    )
    return map_batches(
        partitioned,
        verify_candidates,
        ", ".join(f"{name} long" for name in SliceMember._fields[:6]),
    )


def _iter_members(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[SliceMember]:
    """Yield slice members, recomputing their shingle sets because the texts are smaller and so cheaper to shuffle."""
    for block in iter_row_blocks(batches):
        sets = shingle_sets(block.pop("text"), similarity.words)
        yield from map(
            SliceMember, *block.values(), sets, similarity.index.signatures(sets)
        )


def _union_similar_members(
    members: list[SliceMember], similarity: SimilarityConfig
) -> np.ndarray:
    """Union a slice's similar members and return their roots. Members connected to the centre use it as their root."""
    roots = np.array([m.root for m in members])
    signatures = np.array([m.signature for m in members])
    sizes = np.array([len(m.shingles) for m in members])
    vocabulary, shingle_ids = np.unique(
        np.concatenate([m.shingles for m in members]), return_inverse=True
    )
    sets = np.split(shingle_ids, sizes_to_offsets(sizes)[1:-1])
    probe_mask = np.zeros(len(vocabulary), bool)
    n_residents = sum(not m.visiting for m in members)
    centre = members[0].centre
    for probe in range(n_residents if n_residents < len(members) else 1, len(members)):
        unconnected = np.flatnonzero(roots[: min(probe, n_residents)] != roots[probe])
        candidates = unconnected[
            similarity.index.within_radius(signatures[unconnected], signatures[probe])
        ]
        if not len(candidates):
            continue
        probe_mask[sets[probe]] = True
        hits = probe_mask.take(
            np.concatenate([sets[candidate] for candidate in candidates])
        )
        probe_mask[sets[probe]] = False
        overlap = np.add.reduceat(
            hits, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * overlap
            >= similarity.percent * (sizes[candidates] + sizes[probe] - overlap)
        ]
        if len(matches):
            merged_roots = np.append(roots[matches], roots[probe])
            roots[np.isin(roots, merged_roots)] = (
                centre if centre in merged_roots else merged_roots.min()
            )
    return roots


def _link_across_slices(
    residents: DataFrame, similarity: SimilarityConfig
) -> Iterator[DataFrame]:
    """Yield cross-slice links for members not yet connected to their neighbourhood's centre.

    Each pass searches a wider range of slices. A member stops probing once it is connected to the centre.
    """
    probes, postings = _build_probes_and_postings(residents, similarity)
    # Jaccard upper bound: at best a candidate has all of the member's shared shingles. The candidate's remaining
    # shingles, including its private ones, enlarge the union.
    min_union_size = col("n_shingles") + greatest(
        col("fewest_shingles") - col("shared"), "fewest_private"
    )
    can_match = 100 * col("shared") >= similarity.percent * min_union_size
    n_searched = 1
    while not (probes := probes.filter(col("slices") > n_searched)).isEmpty():
        routes = (
            probes.withColumn("circle", expr(f"slice div {n_searched * WIDENING}"))
            .join(
                postings.withColumn(
                    "circle", expr(f"host div {n_searched * WIDENING}")
                ),
                [*SHINGLE, "circle"],
            )
            .filter(
                can_match & expr(f"host div {n_searched} != slice div {n_searched}")
            )
            .select(
                *SLICE, "doc_id", "host", expr(f"slice div {WIDENING}").alias("party")
            )
        )
        visitors = materialize(
            residents.join(routes.distinct(), [*SLICE, "doc_id"]).withColumn(
                "slice", col("host")
            )
        )
        targets = residents.join(visitors.select(*SLICE, "party").distinct(), SLICE)
        links = materialize(_link(targets, similarity, visitors))
        yield links
        probes = probes.join(
            links.filter("root = centre"), ["neighbourhood", "doc_id"], "left_anti"
        )
        n_searched *= WIDENING


def _build_probes_and_postings(
    residents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return probe shingles for members not connected to the centre, and an inverted index from shingle to slices.

    Uses prefix filtering: a match lacks at most ``100 - percent`` percent of a member's shingles, so it must overlap
    any larger subset. Each member probes with the shingles that occur in the fewest slices. If these are all *private*
    (found only in its own slice), it has no match in another slice.
    """

    def list_shingles(block):
        return {
            "shingles": [
                shingles.view(np.int64)
                for shingles in shingle_sets(block, similarity.words)
            ]
        }

    shingle_col = explode(
        map_texts(list_shingles, "shingles array<long>", "text")["shingles"]
    ).alias("shingle")
    is_unconnected = (col("root") != col("centre")).alias("loose")
    shingles = materialize(
        residents.select(
            *SLICE, "slices", "doc_id", "n_shingles", is_unconnected, shingle_col
        )
    )
    slice_counts = materialize(
        shingles.groupBy(*SHINGLE)
        .agg(count_distinct("slice").alias("spread"))
        .filter("spread > 1")
    )

    member_window = Window.partitionBy("neighbourhood", "doc_id")
    rank = row_number().over(member_window.orderBy(desc("spread"), "shingle"))
    n_shared = count("*").over(member_window)
    ranked = materialize(
        shingles.join(slice_counts, SHINGLE).withColumns(
            {"place": rank, "shared": n_shared}
        )
    )
    min_size_aggs = F.min("n_shingles").alias("fewest_shingles"), expr(
        "min(n_shingles - shared) AS fewest_private"
    )
    postings = materialize(
        ranked.groupBy(*SHINGLE, col("slice").alias("host")).agg(*min_size_aggs)
    )
    # Shingles are ranked most frequent first. A match must contain at least one from this rank onwards.
    return (
        ranked.filter(
            col("loose")
            & (100 * col("place") >= similarity.percent * col("n_shingles"))
        ),
        postings,
    )
