"""Near-duplicate document detection using SuperMinHash signatures, LSH banding, verification and union-find.

Buckets are never capped or expanded into all pairs. Members are first verified against two pivots of their bucket,
which resolves groups of duplicates of any size. A bucket is *open* (unresolved) if its non-pivot members still belong
to different groups, as happens when many documents share a passage. Those members go through an exact similarity join
that looks only for matches between different groups.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    sort_array,
    struct,
)

from tripdock.llm.frames import (
    select_id_and_text,
    shuffle_hash_join,
    materialize,
    temporary_store,
    row_struct,
)
from tripdock.llm.superminhash import band_keys, shingle_sets, signatures
from tripdock.llm.tasks import Columns, map_slices
from tripdock.operators.components import connected_components
from tripdock.operators.joins import join_aggregate


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: The number of words per shingle.
        percent: The minimum Jaccard similarity for two shingle sets to match, in percent.
        bands: The number of bands per signature.
        band_rows: The number of values per band. With the defaults, the probability that a pair shares no band is
            about 5e-6 at the threshold and 5e-8 at 80 percent similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates and label each group with its smallest id. Matches are verified on the full shingle sets.

    A text shorter than a shingle counts as one shingle. A null or blank text has no shingles and never matches.
    Every input row produces one output row. Rows that share an id are treated as one document, with the matches of all
    their texts. A row with a null id never matches, has a null ``component_id`` and is kept.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id``, and ``kept``, which flags the document retained from each group.
    """
    texts = select_id_and_text(documents)
    schema = "doc_id bigint, n_shingles bigint, buckets array<bigint>"
    with temporary_store(documents.sparkSession) as stage:
        sketches = stage(
            map_slices(texts, partial(_sketch, similarity=similarity), schema)
        )
        members = stage(_with_pivots(stage(_bucket_members(sketches))))
        candidates = stage(
            shuffle_hash_join(
                texts, members.select("doc_id").distinct(), ["doc_id"], "left_semi"
            )
        )
        pivot_pairs = members.select(
            explode("pivots").alias("a"), col("doc_id").alias("b")
        )
        groups = connected_components(
            stage(_verify_pairs(pivot_pairs, candidates, similarity))
        )

        unresolved = shuffle_hash_join(
            candidates, _unresolved_members(members, groups), ["doc_id"]
        )
        schema = "doc_id bigint, component bigint, shingles array<bigint>"
        doc_shingles = stage(
            map_slices(
                unresolved, partial(_list_shingles, similarity=similarity), schema
            )
        )
        cross_group_pairs = stage(
            _cross_group_candidates(
                stage(_prefixes(doc_shingles, similarity)), similarity
            )
        )
        if not cross_group_pairs.isEmpty():
            cross_group_edges = stage(
                _verify_pairs(cross_group_pairs, candidates, similarity)
            )
            groups = connected_components(
                groups.select("component", "node")
                .toDF("a", "b")
                .union(cross_group_edges)
            )
        labelled = materialize(
            _with_group(sketches, groups).selectExpr(
                "doc_id", "n_shingles", "component AS component_id"
            )
        )
    return labelled.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` flags as ``kept``, with all their original columns."""
    duplicate_ids = (
        near_duplicate_groups(documents, similarity).filter("NOT kept").select("doc_id")
    )
    return shuffle_hash_join(
        documents.select("doc_id", row_struct()), duplicate_ids, ["doc_id"], "left_anti"
    ).select("row.*")


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of shared buckets. A document's ``centrality`` is the total size of its shared buckets."""
    entries = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0").selectExpr(
        "doc_id", "explode(buckets) AS bucket"
    )
    members = join_aggregate(
        entries, entries.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    )
    return members.selectExpr(
        "bucket", "doc_id", "sum(count) OVER (PARTITION BY doc_id) AS centrality"
    )


def _with_pivots(members: DataFrame) -> DataFrame:
    """Add the ``pivots`` of each member's bucket: the document with the smallest id and the most central one.

    The latter is the original of edited copies, or the document that consists mostly of the passage the others share.
    """
    pivots = expr(
        "array_distinct(array(min(doc_id), max(struct(centrality, doc_id)).doc_id)) AS pivots"
    )
    return join_aggregate(
        members.drop("centrality"), members.groupBy("bucket").agg(pivots), ["bucket"]
    )


def _with_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    labelled = df.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return labelled.withColumn("component", coalesce("component", "doc_id"))


def _unresolved_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component`` of documents that share a bucket with a group they weren't compared to."""
    non_pivots = _with_group(
        members.filter("NOT array_contains(pivots, doc_id)").drop("pivots"), groups
    )
    buckets = non_pivots.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("is_open")
    )
    return (
        join_aggregate(non_pivots, buckets.filter("is_open"), ["bucket"])
        .select("doc_id", "component")
        .distinct()
    )


def _cross_group_candidates(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate candidate pairs ``(a, b)`` covering all cross-component matches by prefix filtering (Xiao et al., 2008).

    Documents are first aggregated by shingle, component and size, and each document is paired only with aggregates
    whose overlap bounds allow a match. Documents in the same component are therefore never paired, however large it is.
    """
    percent = similarity.percent
    group_keys = ["shingle", "component", "size"]
    may_match = (
        f"{100 + percent} * least(rest, other_rest) >= {percent} * (size + other_size)"
    )
    # The smaller set of a matching pair must overlap in a larger fraction of its shingles, so its bound is tighter.
    may_be_smaller = f"{100 + percent} * rest >= {2 * percent} * size"

    bounds = (
        prefixes.filter(may_be_smaller)
        .groupBy(*group_keys)
        .agg(F.max("rest").alias("rest"))
    )
    probes = prefixes.select(*group_keys, "rest", "doc_id").toDF(
        "shingle", "other", "other_size", "other_rest", "b"
    )
    candidates = probes.join(bounds, "shingle").filter(
        f"component != other AND size <= other_size AND {may_match}"
    )
    return (
        prefixes.join(candidates.drop("rest"), group_keys)
        .filter(may_match)
        .selectExpr("doc_id AS a", "b")
    )


def _prefixes(doc_shingles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's prefix: the shingles that could be the rarest it shares with a match in another component.

    ``rest`` counts the cross-component shingles from that position onwards, which is an upper bound on the overlap.
    Documents with too few cross-component shingles to reach the threshold produce no rows.
    """
    postings = doc_shingles.selectExpr(
        "doc_id", "component", "bigint(size(shingles)) AS size", "shingles"
    )
    postings = postings.select(
        "doc_id", "component", "size", explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("frequency"),
        (F.min("component") < F.max("component")).alias("crosses"),
    )
    rarest_first = sort_array(collect_set(struct("frequency", "shingle"))).alias(
        "crossing"
    )
    return (
        join_aggregate(postings, shingle_stats.filter("crosses"), ["shingle"])
        .groupBy("doc_id", "component", "size")
        .agg(rarest_first)
        .selectExpr(
            "doc_id",
            "component",
            "size",
            "size(crossing) AS n",
            "crossing.shingle AS shingles",
        )
        .selectExpr(
            "doc_id",
            "component",
            "size",
            "n",
            "posexplode(shingles) AS (place, shingle)",
        )
        .selectExpr(
            "doc_id", "component", "size", "shingle", "bigint(n - place) AS rest"
        )
        .filter(f"100 * rest >= {similarity.percent} * size")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Deduplicate the pairs ``(a, b)`` and keep those whose full shingle sets meet the Jaccard threshold."""
    pairs = (
        pairs.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    for side in ("b", "a"):
        pairs = pairs.join(
            texts.selectExpr(f"doc_id AS {side}", f"text AS text_{side}"), side
        )
    return map_slices(
        pairs, partial(_similar_pairs, similarity=similarity), "a bigint, b bigint"
    )


def _sketch(part: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    shingles, offsets = shingle_sets(part["text"], similarity.shingle_words)
    keys = band_keys(
        signatures(shingles, offsets, similarity.bands * similarity.band_rows),
        similarity.bands,
    )
    buckets = pa.FixedSizeListArray.from_arrays(keys.reshape(-1), keys.shape[1])
    return {
        "doc_id": part["doc_id"],
        "n_shingles": np.diff(offsets),
        "buckets": buckets,
    }


def _list_shingles(part: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    shingles, offsets = shingle_sets(part["text"], similarity.shingle_words)
    shingle_lists = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
    return {
        "doc_id": part["doc_id"],
        "component": part["component"],
        "shingles": shingle_lists,
    }


def _similar_pairs(part: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    encoded_texts = pa.concat_arrays(
        [part["text_a"], part["text_b"]]
    ).dictionary_encode()
    shingles, offsets = shingle_sets(encoded_texts.dictionary, similarity.shingle_words)
    sets = np.split(shingles, offsets[1:-1])
    left, right = encoded_texts.indices.to_numpy().reshape(2, -1)
    overlap = np.array(
        [
            len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            for a, b in zip(left, right)
        ]
    )
    sizes = np.diff(offsets)
    is_match = (overlap > 0) & (
        100 * overlap >= similarity.percent * (sizes[left] + sizes[right] - overlap)
    )
    return {side: part[side].filter(is_match) for side in ("a", "b")}
