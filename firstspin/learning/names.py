"""Fuzzy matching of names that differ only in spelling, word order or a single typo."""

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    translate,
    trim,
    xxhash64,
)

from firstspin.functions.hashing import set_fingerprint
from firstspin.operators.joins import skew_join
from firstspin.runtime.staging import stage

# Stop words that acts often add to or drop from their names.
_FILLER_WORDS = [
    "the",
    "and",
    "band",
    "collective",
    "ensemble",
    "orchestra",
    "trio",
    "quartet",
]

# Maps accented Latin, Greek and Cyrillic letters to their base letters.
_BASE_LETTERS = {
    letter: decomposed[0]
    for letter in map(chr, [*range(0xC0, 0x500), *range(0x1E00, 0x1F00)])
    if letter.islower() and len(decomposed := unicodedata.normalize("NFD", letter)) > 1
}


def group_similar_names(artists: DataFrame) -> DataFrame:
    """Return one row per ``artist_id`` and shared ``name_group``, with the ``group_size``.

    A group contains names that are equal after deleting at most one character from each. An id can
    be in several groups, so a third name never splits a similar pair. Blank names are excluded.
    """
    spellings = stage(
        artists.select(
            "artist_id", explode(_normalized_spellings("name")).alias("spelling")
        )
    )
    keyed = spellings.withColumn("key", xxhash64("spelling"))
    variants = _deletion_variants(
        keyed.select("key", "spelling").distinct()
    ).repartition("variant")
    # Variants shared by the same set of spellings form one group. A variant has at most one
    # spelling per character and position, so the collected list stays small.
    groups = variants.groupBy("variant").agg(
        xxhash64(set_fingerprint("key")).alias("name_group"),
        collect_list("key").alias("keys"),
    )
    spelling_groups = groups.select(
        explode("keys").alias("key"), "name_group"
    ).distinct()
    artist_groups = skew_join(keyed, spelling_groups, "key")
    members = stage(artist_groups.select("artist_id", "name_group").distinct())
    group_sizes = members.groupBy("name_group").agg(count("*").alias("group_size"))
    return skew_join(members, group_sizes.filter("group_size > 1"), "name_group")


def _normalized_spellings(name_col: str) -> Column:
    """Return a name's normalized forms, in original and in sorted word order.

    Normalization lowercases the name and removes accents, punctuation and stop words.
    """
    unaccented = translate(
        lower(name_col), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    tokens = split(regexp_replace(unaccented, r"[\p{M}'’]", ""), r"[^\p{L}\p{N}]+")
    filtered_tokens = array_except(tokens, lit(_FILLER_WORDS))
    forms = (
        coalesce(
            *(
                nullif(text, lit(""))
                for text in (array_join(ordered_tokens, ""), trim(name_col))
            )
        )
        for ordered_tokens in (filtered_tokens, sort_array(filtered_tokens))
    )
    return array_distinct(array_compact(array(*forms)))


def _deletion_variants(spellings: DataFrame) -> DataFrame:
    """Return, per ``key``, a ``variant`` hash of the spelling and of each one-character deletion.

    A string's hash is the XOR of its (character, position) hashes. A deletion shifts later
    characters left by one, so prefix XORs yield all variants in time linear in the string length.
    """
    characters = posexplode(regexp_extract_all("spelling", lit("(?s)."), 0))
    char_hashes = spellings.select("key", characters.alias("place", "letter")).select(
        "key",
        "place",
        xxhash64("letter", "place").alias("own"),
        xxhash64("letter", col("place") - 1).alias("moved"),
    )
    full_window = Window.partitionBy("key").orderBy("place")
    running_window = full_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = full_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_hash = bit_xor("own").over(running_window).bitwiseXOR(col("own"))
    suffix_hash = (
        bit_xor("moved")
        .over(full_window)
        .bitwiseXOR(bit_xor("moved").over(running_window))
    )
    variants = array(
        prefix_hash.bitwiseXOR(suffix_hash), bit_xor("own").over(full_window)
    )
    hashed = char_hashes.select("key", variants.alias("variants"))
    return hashed.select("key", explode("variants").alias("variant")).distinct()
