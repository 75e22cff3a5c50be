"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are linked to one representative, and only that one is processed further.
2. It is indexed under each coordinate-value pair, or *term*, of its signature. Two signatures that reach the match
   threshold must share a term in their *prefixes* (their rarest terms), so only those posting lists are kept. This
   prunes documents that share too few terms with the rest of the corpus, which is most of them.
3. Posting lists with the same first member form a *candidate group*, so a text is shuffled once for many lists. A task
   counts a group's collisions using prefix and skip merging, verifies matches on the full shingle sets, and emits one
   edge per document instead of all pairs.
4. A group too large for one task is first pruned of *isolated documents*, which have too many unique shingles to
   match, as is typical of templated pages. The rest are joined in random blocks, connecting near copies at linear
   cost. Documents outside the largest component are then joined with the whole group by block, so no match is missed.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.llm import frames
from clickmill.llm.arrays import (
    SLICE_BYTES,
    binary_array,
    chunk_by_bytes,
    iter_sorted_groups,
    segment_sums,
    mix64,
    make_text_udf,
)
from clickmill.llm.components import connected_components
from clickmill.llm.minhash import (
    NUM_PERMUTATIONS,
    InvertedIndexBlock,
    SimilarityConfig,
    compute_shingles,
    compute_signatures,
)
from clickmill.operators.joins import broadcast_if_small

BLOCK_BYTES = 4 << 20

_BYTES_PER_SIGNATURE = 4096


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the connected component, and the document with that id is kept. A null or
    wordless text has no shingles or edges. Rows that share an id form one node with all of their edges. A row with a
    null id has no edges and a null component, and is kept. Other columns are ignored; empty input yields empty output.
    """
    sketches = _sketch_documents(docs, similarity)

    def component_columns(match: Column) -> dict[str, Column]:
        return {
            "component_id": F.coalesce(match["linked_id"], "doc_id"),
            "kept": match.isNull(),
        }

    components = _find_components(docs, sketches, similarity, block_bytes)
    return frames.add_lookup_columns(
        sketches.select("doc_id", "n_shingles"),
        components,
        {"doc_id": frames.doc_id()},
        component_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates` with all their columns, deduplicated by id and text."""
    sketches = _sketch_documents(docs, similarity)
    key = frames.row_key()
    near_duplicates = _find_components(docs, sketches, similarity, block_bytes).select(
        "doc_id", F.lit(True).alias("goes")
    )
    exact_duplicates = (
        sketches.groupBy(*key)
        .count()
        .where("count > 1")
        .select("doc_id", F.lit(False).alias("goes"))
    )
    drop_flags = frames.save(
        near_duplicates.union(exact_duplicates)
        .groupBy("doc_id")
        .agg(F.max("goes").alias("goes"))
    )

    drop_col = frames.unused_name(docs, "goes")
    version_col = frames.unused_name(docs, "version")
    flagged = frames.add_lookup_columns(
        docs,
        frames.hint_shuffle_hash(drop_flags),
        {"doc_id": key["doc_id"]},
        lambda match: {drop_col: match["goes"]},
    )
    deduplicated = flagged.where(F.col(drop_col).isNull())
    if drop_flags.where("NOT goes").count():
        duplicate_rows = flagged.where(~F.col(drop_col)).withColumn(
            version_col, key["version"]
        )
        deduplicated = deduplicated.union(
            duplicate_rows.dropDuplicates(["doc_id", version_col]).drop(version_col)
        )
    return deduplicated.drop(drop_col)


def _sketch_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's key, shingle count, 128-bit shingle set digest and MinHash signature."""
    if (
        similarity.width < 1
        or not 0 < similarity.percent <= 100
        or similarity.min_collisions < 1
    ):
        raise ValueError(
            f"Signatures of {NUM_PERMUTATIONS} coordinates cannot find {similarity}."
        )
    sketch_batch = functools.partial(_sketch_texts, similarity.width)
    sketch_udf = make_text_udf(
        sketch_batch,
        "n_shingles long, digest binary, signature array<long>",
        SLICE_BYTES // 2,
    )
    sketches = docs.select(
        *frames.alias_columns(frames.row_key()),
        sketch_udf(frames.text()).alias("summary"),
    )
    return frames.save(sketches.select("doc_id", "version", "summary.*"))


def _sketch_texts(width: int, texts: pa.Array) -> pa.Array:
    shingles = compute_shingles(texts, width)
    row_offsets = np.arange(len(texts) + 1)
    digests = np.stack(
        [
            segment_sums(hashes, shingles.offsets)
            for hashes in (shingles.hashes, mix64(shingles.hashes))
        ],
        1,
    )
    signatures = pa.ListArray.from_arrays(
        row_offsets * NUM_PERMUTATIONS, compute_signatures(shingles).ravel()
    )
    columns = [
        np.diff(shingles.offsets),
        binary_array(digests, 16 * row_offsets),
        signatures,
    ]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "signature"])


def _find_components(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Map each document to the smallest id in its connected component, omitting the document with that id."""
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    first_doc = F.min(F.struct("doc_id", "version", "signature")).alias("first")
    digest_groups = valid_sketches.groupBy("digest").agg(
        first_doc, F.count("*").alias("rows")
    )
    representatives = frames.save(digest_groups.select("digest", "first.*", "rows"))
    duplicate_digests = representatives.where("rows > 1").select(
        "digest", F.col("doc_id").alias("linked_id")
    )
    exact_edges = frames.save(
        valid_sketches.join(duplicate_digests, "digest").select("doc_id", "linked_id")
    )

    members = _join_texts(
        _find_candidate_groups(representatives, similarity.min_collisions), docs
    )
    large_groups = _find_large_groups(members, block_bytes)
    has_large_groups = large_groups.count() > 0
    if (
        has_large_groups
        and (
            isolated_docs := _find_isolated_docs(members, large_groups, similarity)
        ).count()
    ):
        members = _drop_isolated_docs(members, large_groups, isolated_docs)
        large_groups = _find_large_groups(members, block_bytes)
    components = connected_components(
        exact_edges.union(
            _join_tiles(_build_random_tiles(members, large_groups), similarity)
        )
    )
    if not has_large_groups:
        return components

    large_group_members = members.join(
        broadcast_if_small(large_groups), "leader", "left_semi"
    ).join(components, "doc_id", "left")
    labelled = frames.save(
        large_group_members.withColumn("label", F.coalesce("linked_id", "doc_id"))
    )
    remaining_edges = _join_tiles(
        _build_remaining_tiles(labelled, block_bytes), similarity
    )
    return (
        connected_components(components.union(remaining_edges))
        if remaining_edges.count()
        else components
    )


def _find_candidate_groups(
    representatives: DataFrame, min_collisions: int
) -> DataFrame:
    """Assign documents to candidate groups, keyed by `leader`. Every matching pair shares at least one group."""
    postings = representatives.select("version", F.explode("signature").alias("term"))
    shared_terms = frames.save(postings.groupBy("term").count().where("count > 1"))
    terms_by_frequency = F.sort_array(F.collect_list(F.struct("count", "term")))[
        "term"
    ].alias("terms")
    doc_terms = (
        postings.join(shared_terms, "term").groupBy("version").agg(terms_by_frequency)
    )
    # Terms unique to a document are its rarest, so they already count towards its prefix length.
    prefix = F.slice(
        "terms", 1, F.greatest(F.size("terms") - min_collisions + 1, F.lit(0))
    )
    prefixes = frames.save(doc_terms.select("version", F.explode(prefix).alias("term")))
    posting_lists = prefixes.groupBy("term").agg(
        F.min("version").alias("leader"), F.count("*").alias("length")
    )
    return prefixes.join(frames.save(posting_lists.where("length > 1")), "term").select(
        "version", "leader"
    )


def _join_texts(candidate_groups: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one row per member of each candidate group, with its id, text and estimated in-memory size."""
    leaders = candidate_groups.groupBy("version").agg(
        F.collect_set("leader").alias("leaders")
    )
    doc_texts = docs.select(
        *frames.alias_columns(frames.row_key()), frames.text().alias("text")
    ).where("doc_id IS NOT NULL")
    candidates = doc_texts.join(leaders, "version").dropDuplicates(["version"])
    size = F.octet_length("text").cast("long") + _BYTES_PER_SIGNATURE
    return frames.save(
        candidates.select(
            F.explode("leaders").alias("leader"),
            "doc_id",
            "version",
            "text",
            size.alias("bytes"),
        )
    )


def _find_large_groups(members: DataFrame, block_bytes: int) -> DataFrame:
    """Return the `leader` and number of `blocks` of each candidate group larger than one block."""
    sizes = members.groupBy("leader").agg(
        F.ceil(F.sum("bytes") / block_bytes).alias("blocks")
    )
    return frames.save(sizes.where("blocks > 1"))


def _find_isolated_docs(
    members: DataFrame, large_groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `version` of each document that cannot have a match within a large candidate group.

    A shingle that is unique across the large groups counts towards every Jaccard union of its document but no
    intersection, which gives an upper bound on similarity.
    """

    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        hashes, offsets = compute_shingles(texts, similarity.width)
        return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))

    large_group_docs = members.join(
        broadcast_if_small(large_groups), "leader", "left_semi"
    ).select("version", "text")
    shingle_udf = make_text_udf(compute_shingle_sets, "array<long>", SLICE_BYTES // 2)
    shingle_sets = large_group_docs.dropDuplicates(["version"]).select(
        "version", shingle_udf("text").alias("set")
    )
    postings = shingle_sets.withColumn("size", F.size("set")).select(
        "version", "size", F.explode("set").alias("shingle")
    )
    doc_frequencies = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("version").alias("version"),
        F.min("size").alias("size"),
    )
    unique_counts = (
        doc_frequencies.where("holders = 1").groupBy("version", "size").count()
    )
    is_isolated = 100 * F.col("count") > (100 - similarity.percent) * F.col(
        "size"
    ).cast("long")
    return frames.save(unique_counts.where(is_isolated).select("version"))


def _drop_isolated_docs(
    members: DataFrame, large_groups: DataFrame, isolated_docs: DataFrame
) -> DataFrame:
    """Remove isolated documents from large groups only, since they may still have matches in small groups."""
    flags = broadcast_if_small(isolated_docs.withColumn("is_loner", F.lit(True)))
    flagged = members.join(broadcast_if_small(large_groups), "leader", "left").join(
        flags, "version", "left"
    )
    return frames.save(
        flagged.where("blocks IS NULL OR is_loner IS NULL").select(*members.columns)
    )


def _build_random_tiles(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Build one tile per small group. Hash-partition each large group into blocks twice, so its blocks overlap."""
    block_ids = [
        F.xxhash64(
            "leader", F.lit(salt), F.pmod(F.xxhash64("version", F.lit(salt)), "blocks")
        )
        for salt in (0, 1)
    ]
    tiles = F.when(F.col("blocks").isNull(), F.array("leader")).otherwise(
        F.array(*block_ids)
    )
    columns = {
        "tile": F.explode(tiles),
        "second": F.lit(False),
        "label": F.col("doc_id"),
    }
    return members.join(broadcast_if_small(large_groups), "leader", "left").select(
        *frames.alias_columns(columns), "text"
    )


def _build_remaining_tiles(labelled: DataFrame, block_bytes: int) -> DataFrame:
    """Build block-pair tiles covering all pairs in a candidate group, except those within its largest component.

    Blocks outside the largest component are numbered first. Each is paired with itself and every later block.
    """
    component_sizes = labelled.groupBy("leader", "label").agg(
        F.sum("bytes").alias("bytes")
    )
    layout = component_sizes.groupBy("leader").agg(
        F.max_by("label", F.struct("bytes", "label")).alias("largest"),
        F.ceil((F.sum("bytes") - F.max("bytes")) / block_bytes).alias("outer"),
        F.ceil(F.max("bytes") / block_bytes).alias("inner"),
    )
    outer_blocks = F.col("outer")
    in_largest = F.col("label") == F.col("largest")
    block = F.when(in_largest, outer_blocks + F.pmod("version", "inner")).otherwise(
        F.pmod("version", outer_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest, outer_blocks).otherwise(outer_blocks + F.col("inner")) - 1,
    )
    unresolved_members = labelled.join(
        broadcast_if_small(frames.save(layout.where(outer_blocks > 0))), "leader"
    )
    paired = unresolved_members.withColumn("partner", F.explode(partner_blocks))
    tile = F.xxhash64("leader", F.least(block, "partner"), F.greatest(block, "partner"))
    return paired.select(
        tile.alias("tile"), (block > F.col("partner")).alias("second"), "label", "text"
    )


def _join_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges between labels in each tile. Tiles with a `second` block only compare cross-block pairs."""
    min_collisions = similarity.min_collisions

    def join_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        labels = tile["label"].to_numpy()
        split = tile["second"].to_numpy(zero_copy_only=False).argmax()
        min_labels = InvertedIndexBlock(tile["text"], similarity, min_collisions).join(
            labels, split
        )
        return pa.record_batch(
            {
                "doc_id": labels[min_labels < labels],
                "linked_id": min_labels[min_labels < labels],
            }
        )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (
            join_tile(pa.concat_batches(list(tile_batches)))
            for _, tile_batches in iter_sorted_groups(batches, "tile")
        )
        return map(pa.concat_batches, chunk_by_bytes(filter(len, edges), 1 << 16))

    partitioned = tiles.repartition("tile").sortWithinPartitions("tile", "second")
    return frames.save(
        partitioned.mapInArrow(join_partition, "doc_id long, linked_id long")
    )
