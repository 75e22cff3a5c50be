"""Deduplicate lines shared by many documents using a seen-once and a seen-twice Bloom filter.

1. Scan the corpus, hash each line, and build the two sharded filters from the hashes.
2. Scan again and check each line against a copy of the seen-twice filter folded to a bounded size. Only matching
   lines are emitted as candidates. If the number of repeated lines exceeds that copy's capacity, the candidates
   are also checked against the sharded filter.
3. Group the candidates by their full keys to confirm the duplicates and choose the document that retains them.
   Bloom filter false positives therefore add a little work but never change the result.
"""

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.llm import frames
from clickmill.llm.arrays import hash_strings, slice_by_bytes, make_text_udf
from clickmill.llm.bloom import might_contain, build_duplicate_filter

# Maximum broadcast filter size, a power of two: 64 MB, which is enough for 33 million distinct repeated lines.
MAX_BROADCAST_WORDS = 1 << 23


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, keep: str = "first"
) -> DataFrame:
    """Remove frequently repeated lines from `text`, and add `n_lines` (the original line count) and `n_dropped`.

    Text is split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key
    has at least `min_chars` code points and appears in at least `min_docs` documents, its lines are removed from all
    but the document with the smallest id (`keep="first"`) or the largest (`keep="last"`).

    A null or empty text counts as one empty line and is unchanged. A text with all its lines removed becomes empty.
    Rows that share an id count as one document, and each is rewritten. Rows with a null id are excluded from
    deduplication and keep their text. An empty input produces an empty output.
    """
    if keep not in ("first", "last") or min_docs < 2 or min_chars < 1:
        raise ValueError(
            "Keep the 'first' or the 'last' of at least two documents, for keys that are not empty."
        )
    row_key = frames.row_key()
    candidates = frames.save(find_candidate_lines(docs, min_chars))

    retained_doc_id = (F.min if keep == "first" else F.max)("doc_id").alias("keeper")
    key_stats = candidates.groupBy("key").agg(
        retained_doc_id, F.count_distinct("doc_id").alias("docs")
    )
    duplicate_keys = frames.save(
        key_stats.where(F.col("docs") >= min_docs).drop("docs")
    )
    duplicate_lines = candidates.join(duplicate_keys, "key").where("doc_id <> keeper")
    lines_to_drop = frames.save(
        duplicate_lines.groupBy(*row_key).agg(F.collect_set("line").alias("lines"))
    )

    def build_output_columns(lookup_row: Column) -> dict[str, Column]:
        text = frames.text()
        n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
        return {
            "text": F.coalesce(
                F.arrow_udf(_remove_lines, "string")(text, lookup_row["lines"]), "text"
            ),
            "n_lines": n_newlines.cast("long") + 1,
            "n_dropped": F.coalesce(F.array_size(lookup_row["lines"]), F.lit(0)).cast(
                "long"
            ),
        }

    return frames.add_lookup_columns(
        docs, frames.hint_shuffle_hash(lines_to_drop), row_key, build_output_columns
    )


def find_candidate_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the row key, `line` number and `key` of all duplicate lines meeting `min_chars`, plus false positives."""
    row_key = frames.row_key()
    keyed_docs = docs.select(
        *frames.alias_columns(row_key), frames.text().alias("text")
    ).where("doc_id IS NOT NULL")
    hash_udf = make_text_udf(functools.partial(_hash_lines, min_chars), "array<long>")
    hashes = keyed_docs.select(hash_udf("text").alias("hashes")).select(
        F.explode("hashes").alias("hash")
    )
    bloom_filter = build_duplicate_filter(frames.save(hashes))

    required_words = bloom_filter.needed_size()
    folded = docs.sparkSession.sparkContext.broadcast(
        bloom_filter.fold(min(required_words, MAX_BROADCAST_WORDS))
    )
    probe_lines = functools.partial(_look_up_lines, min_chars, folded)
    probe_udf = make_text_udf(
        probe_lines, "array<struct<line int, hash long, key string>>"
    )
    candidates = keyed_docs.withColumn("found", probe_udf("text")).select(
        *row_key, F.inline("found")
    )
    return (
        bloom_filter.suspects(candidates)
        if required_words > MAX_BROADCAST_WORDS
        else candidates
    ).drop("hash")


def _extract_line_keys(
    min_chars: int, texts: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the keys meeting `min_chars`, their indices in the flattened line array, and each text's offset in it."""
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.values))
    line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    return keys.take(line_indices), line_indices, lines.offsets.to_numpy()


def _hash_lines(min_chars: int, texts: pa.Array) -> pa.Array:
    keys, line_indices, offsets = _extract_line_keys(min_chars, texts)
    return pa.ListArray.from_arrays(
        np.searchsorted(line_indices, offsets), hash_strings(keys).view(np.int64)
    )


def _look_up_lines(min_chars: int, folded: Broadcast, texts: pa.Array) -> pa.Array:
    """For each text, return the line number, hash and key of every line that matches the folded filter."""
    keys, line_indices, offsets = _extract_line_keys(min_chars, texts)
    hashes = hash_strings(keys)
    matches = np.flatnonzero(might_contain(folded.value, hashes))
    match_offsets = np.searchsorted(line_indices[matches], offsets)
    line_numbers = line_indices[matches] - np.repeat(
        offsets[:-1], np.diff(match_offsets)
    )
    columns = [
        line_numbers.astype(np.int32),
        hashes[matches].view(np.int64),
        keys.take(matches),
    ]
    return pa.ListArray.from_arrays(
        match_offsets, pa.StructArray.from_arrays(columns, ["line", "hash", "key"])
    )


def _remove_lines(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    """Remove the lines listed in `numbers` from each text. Return null for rows where `numbers` is null."""

    def rewrite_slice(row_slice: slice) -> pa.Array:
        lines = pc.split_pattern(texts[row_slice], "\n")
        to_drop = numbers[row_slice]
        offsets = lines.offsets.to_numpy()
        drop_indices = (
            offsets[pc.list_parent_indices(to_drop).to_numpy()]
            + to_drop.flatten().to_numpy()
        )
        keep = np.delete(np.arange(len(lines.values)), drop_indices)
        out = pa.ListArray.from_arrays(
            np.searchsorted(keep, offsets),
            lines.values.take(keep),
            mask=to_drop.is_null(),
        )
        return pc.binary_join(out, pa.scalar("\n", texts.type))

    return pa.concat_arrays(list(map(rewrite_slice, slice_by_bytes(texts))))
