"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Near duplicates are found with a deletion-neighbourhood join. A variant of a line has up to
``max_edits`` characters deleted and exactly ``max_edits`` gap markers: one at each deletion, the
rest at any position. Two lines share a variant if and only if their edit distance is at most
``max_edits``. Each line is therefore compared only with the earliest line for each of its variants,
regardless of how many lines share that variant.

A line has more variants than characters, so variants are generated only for distinct lines that
share a long segment with another line. No other line can have a near duplicate.
"""

from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    isnull,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from firstspin.llm.corpus import (
    filter_by_doc_ids,
    bind_once,
    select_texts,
    text_or_empty,
)
from firstspin.llm.tasks import Columns, map_partitions, map_texts
from firstspin.llm.words import splitmix64_hash
from firstspin.operators.joins import broadcast_if_small, prefiltered_join, skew_join
from firstspin.runtime.staging import Staged, stage, staged_result

COUNT_COLUMNS = ("n_lines", "n_exact_repeats", "n_near_repeats")

# The text hash distinguishes rows that share a doc_id.
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_LINE_KEY = [*_DOCUMENT_KEY, "line_number"]
_GAP_HASH = splitmix64_hash(np.array([0x110000]))
_RADIX = np.uint64(0x9E3779B97F4A7C15)
_VARIANTS_PER_BATCH = 1 << 19


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove duplicate lines from the ``text`` column of ``docs`` and add ``COUNT_COLUMNS``.

    Text is split on line feeds, and lines are ordered by ``doc_id`` and line number. A line of any
    length is removed if it is within ``max_edits`` insertions, deletions and substitutions of an
    earlier line. Blank lines are kept and not counted. Texts are never truncated.

    Null text becomes an empty string. Null ids sort first, and rows with the same id are ordered by
    text hash; rows that match on both are treated as one document and get the same result. Other
    columns are preserved unless their names are in ``COUNT_COLUMNS``. Empty input returns no rows.
    """
    first_occurrences = _find_first_occurrences(select_texts(docs), max_edits)
    input_docs = docs.drop(*COUNT_COLUMNS)
    keyed_docs = input_docs.select(
        "doc_id",
        xxhash64(text_or_empty()).alias("text_hash"),
        struct("*").alias("given"),
    )
    lines = split(coalesce("given.text", lit("")), "\n")
    deduped_docs = skew_join(
        keyed_docs, first_occurrences, _DOCUMENT_KEY, "left"
    ).select("given", inline(array(bind_once(lines, _rebuild_text))))
    updated_row = col("given").withField("text", col("text"))
    return deduped_docs.withColumn("given", updated_row).select(
        "given.*", *COUNT_COLUMNS
    )


def match_original_documents(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the rows of ``originals`` that ``docs`` came from, matched by id and a shared line."""
    lines = split("text", "\n")

    def hash_lines(df: DataFrame, line: Column) -> DataFrame:
        non_blank = (
            select_texts(df)
            .select("doc_id", line.alias("line"))
            .filter(~_is_blank(col("line")))
        )
        return non_blank.withColumn("line", xxhash64("line"))

    doc_lines = hash_lines(docs, array_max(lines))
    original_lines = hash_lines(originals, explode(lines))
    return filter_by_doc_ids(
        originals,
        doc_lines.join(original_lines, doc_lines.columns, "left_semi"),
        "left_semi",
    )


def variant_keys(line: str, max_edits: int) -> Iterator[np.ndarray]:
    """Generate a 64-bit hash for each variant of ``line``, in chunks of about ``len(line)``."""
    char_hashes = splitmix64_hash(np.frombuffer(line.encode("utf-32-le"), "<u4"))
    powers = np.cumprod(np.full(len(line) + max_edits, _RADIX))

    def hash_variants(
        symbols: np.ndarray, start: int, gaps: int
    ) -> Iterator[np.ndarray]:
        if gaps == 1:
            weights = powers[: len(symbols) + 1]
            prefix_sums = np.append(np.uint64(0), np.cumsum(symbols * weights[:-1]))
            yield (prefix_sums[-1] + (_GAP_HASH - symbols) * weights[:-1])[start:]
            yield (
                prefix_sums
                + _GAP_HASH * weights
                + (prefix_sums[-1] - prefix_sums) * _RADIX
            )[start:]
            return
        for gap_pos in range(start, len(symbols) + 1):
            for suffix_start in range(gap_pos, min(gap_pos + 1, len(symbols)) + 1):
                with_gap = np.concatenate(
                    [symbols[:gap_pos], _GAP_HASH, symbols[suffix_start:]]
                )
                yield from hash_variants(with_gap, gap_pos + 1, gaps - 1)

    return (chunk.view(np.int64) for chunk in hash_variants(char_hashes, 0, max_edits))


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check whether the Levenshtein distance is at most ``max_edits``. Linear in string length."""
    if not max_edits:
        return left == right
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    suffix_pairs = (left[1:], right[1:]), (left[1:], right), (left, right[1:])
    return any(within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs)


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(" \t\r\f\v")) == ""


def _rebuild_text(lines: Column) -> Column:
    index_if_blank = transform(lines, lambda line, index: when(_is_blank(line), index))
    kept_indices = coalesce("kept", array().cast("array<int>"))
    first_seen_count = coalesce("firsts", lit(0))

    def build_result(blank_indices: Column) -> Column:
        output_lines = transform(
            sort_array(concat(blank_indices, kept_indices)), lambda index: lines[index]
        )
        non_blank_count = (size(lines) - size(blank_indices)).cast("bigint")
        counts = (
            non_blank_count,
            non_blank_count - first_seen_count,
            first_seen_count - size(kept_indices),
        )
        count_columns = (
            count.alias(name) for count, name in zip(counts, COUNT_COLUMNS)
        )
        return struct(array_join(output_lines, "\n").alias("text"), *count_columns)

    return bind_once(array_compact(index_if_blank), build_result)


@staged_result
def _find_first_occurrences(docs: DataFrame, max_edits: int) -> DataFrame:
    """Per document, count first occurrences (``firsts``) and list the ``kept`` line numbers."""
    lines = (
        docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
        .select(
            *_DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_number", "text")
        )
        .filter(~_is_blank(col("text")))
    )
    segments = bind_once(
        F.length("text"), partial(_segment_hashes, max_edits=max_edits)
    )
    first_occurrences = stage(
        lines.groupBy(xxhash64("text"), xxhash64(lit(1), "text"))
        .agg(F.min(struct(*_LINE_KEY, segments.alias("segments"))).alias("first"))
        .select("first.*")
    )
    near_duplicates = _find_near_duplicates(
        _find_candidate_lines(lines, first_occurrences), max_edits
    ).withColumn("is_near", lit(True))
    flagged_lines = skew_join(
        first_occurrences,
        broadcast_if_small(Staged(near_duplicates)),
        _LINE_KEY,
        "left",
    )
    return flagged_lines.groupBy(*_DOCUMENT_KEY).agg(
        F.count("*").alias("firsts"),
        collect_list(when(isnull("is_near"), col("line_number"))).alias("kept"),
    )


def _segment_hashes(length: Column, max_edits: int) -> Column:
    """Hash line segments so near duplicates share at least one hash (Li et al., Pass-Join, 2011).

    Split the shorter line into ``max_edits + 1`` segments. Some segment ``i`` is unedited, with at
    most ``i`` edits before it and the rest after it, which bounds its shift in the longer line.
    """
    segment_count, hashes = max_edits + 1, []
    for length_diff in range(segment_count):
        shorter_length = length - length_diff
        for index in range(segment_count):
            start, stop = (
                (shorter_length * boundary / segment_count).cast("int")
                for boundary in (index, index + 1)
            )
            edits_after = max_edits - index
            for shift in range(
                max(-index, length_diff - edits_after),
                min(index, length_diff + edits_after) + 1,
            ):
                segment = substring("text", start + shift + 1, stop - start)
                hashes.append(xxhash64(shorter_length, lit(index), segment))
    return when(lit(max_edits > 0), array_distinct(array(*hashes)))


def _find_candidate_lines(lines: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Return distinct lines that share a segment, with a ``rank`` increasing in corpus order."""
    line_segments = first_occurrences.select(
        *_LINE_KEY, explode("segments").alias("segment")
    )
    shared_segments = Staged(
        line_segments.groupBy("segment").count().filter("count > 1").select("segment")
    )
    matches = prefiltered_join(line_segments, shared_segments, "segment", "left_semi")
    candidate_keys = Staged(matches.select(*_LINE_KEY).distinct())
    candidates = stage(
        prefiltered_join(
            lines, candidate_keys, _LINE_KEY, "left_semi", nulls_match=True
        ).distinct()
    )
    return stage(
        candidates.orderBy(*_LINE_KEY).withColumn("rank", monotonically_increasing_id())
    )


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the line keys of candidates within ``max_edits`` of an earlier candidate."""
    # Variants are many times larger than their lines, so Spark must not partition by input size.
    num_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    ranked_lines = candidates.select("rank", "text")
    variants = map_partitions(
        ranked_lines.repartition(num_partitions, "rank"),
        partial(_emit_variants, max_edits=max_edits),
        "variant bigint, rank bigint",
    )
    earliest_per_variant = Staged(
        variants.groupBy("variant")
        .agg(F.min("rank").alias("earlier"), F.count("*").alias("holders"))
        .filter("holders > 1")
        .drop("holders")
    )
    pairs = prefiltered_join(variants, earliest_per_variant, "variant").filter(
        "earlier < rank"
    )
    text_pairs = pairs.select("rank", "earlier").distinct().join(ranked_lines, "rank")
    text_pairs = skew_join(
        text_pairs, ranked_lines.toDF("earlier", "earlier_text"), "earlier"
    )
    verified = map_texts(
        text_pairs, partial(_verify_candidates, max_edits=max_edits), "rank bigint"
    )
    return candidates.join(verified, "rank", "left_semi").select(*_LINE_KEY)


def _emit_variants(
    batches: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[Columns]:
    def build_batch() -> Columns:
        return {
            "variant": np.concatenate(chunks),
            "rank": np.repeat(ranks, [*map(len, chunks)]),
        }

    ranks, chunks, variant_count = [], [], 0
    for batch in batches:
        for rank, line in zip(batch["rank"].to_pylist(), batch["text"]):
            for chunk in variant_keys(line.as_py(), max_edits):
                if variant_count >= _VARIANTS_PER_BATCH:
                    yield build_batch()
                    ranks, chunks, variant_count = [], [], 0
                ranks.append(rank)
                chunks.append(chunk)
                variant_count += len(chunk)
    if chunks:
        yield build_batch()


def _verify_candidates(block: pa.RecordBatch, max_edits: int) -> Columns:
    pairs = zip(block["text"].to_pylist(), block["earlier_text"].to_pylist())
    return {
        "rank": block["rank"].filter(
            [within_edit_distance(*pair, max_edits) for pair in pairs]
        )
    }
