"""Remove near-duplicate lines with an exact set-similarity join built only from DataFrame functions.

The join uses prefix filtering (Xiao et al., 2008):

1. Deduplicate identical lines to their first occurrence, so any number of copies costs one pre-aggregated row.
2. Count tokens across the distinct lines and sort each line's tokens in a global order, rarest first.
3. Build an inverted index on each line's prefix. A posting is a hit if it passes the length and positional filters
   against another posting in the same list, and a line with two hits is a candidate.
4. Verify candidates on their actual words. One earlier match is enough to drop a line, so both joins are semi-joins
   that stop at the first match and never materialize pairs.

With a fixed vocabulary, even the posting lists of rare tokens grow with the corpus. The index is therefore keyed on
bigrams (a token and its successor in the sort order), which doubles the prefix length but makes chance collisions
rare. A token found in only one of two lines breaks at most two bigrams of that line and one of the other. Lines with
similarity t thus share two of the first ``2 (1 - t) n + 2`` bigrams of each line, where n is that line's token count.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from seesaw.llm.frames import (
    select_as,
    place,
    store,
    stored,
    uniform,
    unwrap_rows,
    wrap_rows,
)

# Token counts are bucketed by this many leading hash bits, so the frequency table has a fixed size.
FREQUENCY_BUCKET_BITS = 16
# The JVM interns boxed integers below this value, so a table of these levels is cheap to send and cache-friendly.
FREQUENCY_LEVELS = 128
# Bit width of the size and position fields in a posting. Longer lines skip the positional filter.
SIZE_BITS = 9
_MAX_ENCODED_SIZE = 2**SIZE_BITS - 1
_HOT_KEY_FLAG = 1 << 2 * SIZE_BITS
_KEY_SHIFT = 2 * SIZE_BITS + 1
# Maximum number of hot keys (oversized posting lists) to detect up front, which bounds the broadcast size.
HOT_KEY_LIMIT = 100_000
# For cells with at most this many lines, hashing the words costs more than it saves.
SMALL_GROUP_LINES = 4
# Columns that hold a line's bitmap, 64 bits each.
_BITMAP_COLUMNS = tuple(f"bits_{part}" for part in range(4))
_WHITESPACE_CHARS = " \t\x0b\x0c\r"


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    chunk_lines: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every line whose Jaccard similarity to an earlier line is at least ``threshold``.

    Texts are split on line feeds, and a line's tokens are its distinct lowercased words, split on ASCII whitespace.
    Lines are ordered by document ID, then line number, and an earlier line counts even if it is itself removed. Returns
    every input row with its deduplicated text, ``lines_kept`` and ``lines_removed``, overwriting input columns with
    those names. ``chunk_lines`` is the chunk size used to split large groups of similar lines and does not affect the
    result.

    Blank lines are preserved and not counted. Null and empty texts are unchanged, and long lines are not truncated.
    Null IDs sort last, different texts with the same ID are ordered by hash, and rows with the same ID and text are
    treated as one document and get the same result.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError("threshold must be above 0.5 and at most 1")
    rows = wrap_rows(docs, doc=place(id_column, text_column), text=text_column)
    retained_lines = _get_retained_lines(
        rows.select("doc", "text"),
        Fraction(threshold).limit_denominator(10**6),
        chunk_lines,
    )

    lines = col("lines")
    blank_indices = F.filter(
        sequence(lit(0), F.size(lines) - 1), lambda i: ~_has_words(lines[i])
    )
    joined = (
        rows.drop("text")
        .join(retained_lines, "doc", "left")
        .withColumn("lines", split(col("row")[text_column], "\n"))
    )
    joined = joined.withColumns(
        {"blank": blank_indices, "kept": coalesce("kept", array())}
    )
    text = array_join(
        transform(sort_array(concat("kept", "blank")), lambda i: lines[i]), "\n"
    )
    num_removed = F.size(lines) - F.size("blank") - F.size("kept")
    outputs = {
        text_column: when(lines.isNotNull(), text),
        "lines_kept": F.size("kept").cast("long"),
        "lines_removed": when(lines.isNotNull(), num_removed).otherwise(0).cast("long"),
    }
    return unwrap_rows(joined, outputs)


@stored
def _get_retained_lines(
    docs: DataFrame, threshold: Fraction, chunk_lines: int
) -> DataFrame:
    """Return the non-blank line numbers to keep for each ``doc`` that has the first occurrence of a non-blank line."""
    lines = store(_get_distinct_lines(docs))
    candidates = store(_find_candidates(lines, threshold, chunk_lines))
    duplicates = _find_duplicate_lines(candidates, lines, threshold, chunk_lines)
    first_occurrences = select_as(lines, doc="first.doc", number="first.number")
    locations = first_occurrences.unionByName(
        select_as(duplicates, doc="first.doc", matched="first.number"),
        allowMissingColumns=True,
    )
    # Collecting the lists requires a sort, and a leading numeric key avoids comparing whole structs.
    by_doc = (
        locations.withColumn("hash", xxhash64("doc"))
        .repartition("hash")
        .groupBy("hash", "doc")
    )
    return by_doc.agg(
        array_except(collect_list("number"), collect_list("matched")).alias("kept")
    ).drop("hash")


def _get_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct line's lowercased, single-spaced ``content``, ``first`` occurrence and ``line`` ID."""
    content = col("content")
    lines = docs.select(
        "doc", posexplode(split("text", "\n")).alias("number", "content")
    )
    first_occurrences = (
        lines.filter(_has_words(content))
        .groupBy(content)
        .agg(F.min(struct("doc", "number")).alias("first"))
    )
    # A byte search for irregular whitespace is several times cheaper than the regex that normalizes it.
    separators = (
        lit(separator.encode()) for separator in ["  ", *_WHITESPACE_CHARS[1:]]
    )
    needs_normalizing = reduce(
        operator.or_,
        (contains(content.cast("binary"), separator) for separator in separators),
    )
    normalized = trim(
        when(
            needs_normalizing, regexp_replace(content, f"[{_WHITESPACE_CHARS}]+", " ")
        ).otherwise(content)
    )
    return select_as(
        first_occurrences,
        content=lower(normalized),
        first="first",
        line=monotonically_increasing_id(),
    )


def _has_words(line: Column) -> Column:
    """Check whether a line is non-blank. The first character usually suffices, which avoids decoding for the regex."""
    return (line >= "!") | line.rlike(r"\S")


def _words(content: str = "content") -> Column:
    return split(content, " ")


def _token_hashes() -> Column:
    return transform(_words(), lambda word: xxhash64(word))


def _frequency_bucket(word_hash: Column) -> Column:
    return shiftrightunsigned(word_hash, 64 - FREQUENCY_BUCKET_BITS)


def _count_tokens(lines: DataFrame) -> dict[int, int]:
    counts = (
        lines.select(explode(_words()).alias("word"))
        .groupBy(_frequency_bucket(xxhash64("word")))
        .count()
    )
    return dict(zip(*counts.toArrow().to_pydict().values(), strict=True))


def _sort_tokens_by_frequency(counts: dict[int, int]) -> Column:
    """Return a line's distinct token hashes, each prefixed with its frequency level and sorted rarest first."""
    step = math.log1p(max(counts.values(), default=1)) / (FREQUENCY_LEVELS - 1)
    levels = (
        int(math.log1p(counts.get(bucket, 0)) / step)
        for bucket in range(1 << FREQUENCY_BUCKET_BITS)
    )
    level_lookup = split(lit(",".join(map(str, levels))), ",").cast("array<long>")

    def to_sort_key(word_hash: Column) -> Column:
        # Make the elements non-nullable so Spark sorts the array without boxing.
        level = coalesce(level_lookup[_frequency_bucket(word_hash)], lit(0))
        return shiftleft(level, 56).bitwiseOR(shiftrightunsigned(word_hash, 8))

    # Expressions inside a transform are interpreted, so deduplicate outside it, where codegen applies.
    return sort_array(array_distinct(transform(_token_hashes(), to_sort_key)))


def _max_missing_bigrams(size: Column, threshold: Fraction) -> Column:
    """Return the maximum number of a line's bigrams that can be missing from a similar line."""
    missing_ratio = 2 * (1 - threshold)
    return (
        size.cast("long") * missing_ratio.numerator / missing_ratio.denominator
    ).cast("int")


def _build_postings(lines: DataFrame, tokens: Column, threshold: Fraction) -> DataFrame:
    """Return one row per line and prefix position, keyed by the hash of the bigram at that position.

    This is the largest shuffle, so the fields are bit-packed into one ``posting`` value. From high to low bits, they
    are the key, the hot key flag, the line size and the position. Key collisions only add extra candidates.
    """
    tokenized = select_as(lines, line="line", tokens=tokens)
    size = F.size("tokens")
    prefix = F.slice("tokens", 1, _max_missing_bigrams(size, threshold) + 2)
    exploded = tokenized.select(
        "line", "tokens", posexplode(prefix).alias("position", "token")
    )
    key = xxhash64("token", get("tokens", col("position") + 1))
    payload = shiftleft(least(size, lit(_MAX_ENCODED_SIZE)), SIZE_BITS) + least(
        "position", lit(_MAX_ENCODED_SIZE)
    )
    return select_as(
        exploded, line="line", posting=shiftleft(key, _KEY_SHIFT).bitwiseOR(payload)
    )


def _key(posting: str = "posting") -> Column:
    return shiftright(posting, _KEY_SHIFT)


def _is_hot_key(posting: str = "posting") -> Column:
    return col(posting).bitwiseAND(_HOT_KEY_FLAG) != 0


def _unpack_size_and_position(posting: str = "posting") -> tuple[Column, Column]:
    return shiftright(posting, SIZE_BITS).bitwiseAND(_MAX_ENCODED_SIZE), col(
        posting
    ).bitwiseAND(_MAX_ENCODED_SIZE)


def _find_candidates(
    lines: DataFrame, threshold: Fraction, chunk_lines: int
) -> DataFrame:
    """Return (``cell``, ``line``, ``size``) rows such that any two similar lines share a cell.

    A cell is a candidate group that merges the posting lists with the same minimum line ID, and is identified by that
    ID. Similar lines share many lists but few cells, so their text is shuffled only a few times. Hot keys (lists with
    more than ``chunk_lines`` lines) are detected by sampling. Their postings are flagged, counted as hits and salted,
    so no task receives a whole hot list. ``size`` comes from the postings and is capped at ``_MAX_ENCODED_SIZE``.
    """
    tokens = _sort_tokens_by_frequency(_count_tokens(lines))
    sample_threshold = min(4, chunk_lines)
    sample = _build_postings(
        lines.filter(uniform("line") < sample_threshold / chunk_lines),
        tokens,
        threshold,
    )
    key_counts = sample.groupBy(_key().alias("key")).agg(
        count("*").alias("seen"), F.min("line").alias("leader")
    )
    hot_keys = (
        key_counts.filter(col("seen") > sample_threshold)
        .orderBy(desc("seen"), "key")
        .limit(HOT_KEY_LIMIT)
    )
    hot_keys = broadcast(store(hot_keys.drop("seen")))

    posting = col("posting")
    salt_toggled = posting.bitwiseXOR(
        shiftleft(xxhash64("line"), _KEY_SHIFT).bitwiseOR(_HOT_KEY_FLAG)
    )
    postings = _build_postings(lines, tokens, threshold).join(
        hot_keys, _key() == col("key"), "left"
    )
    salted_posting = when(col("leader").isNull(), posting).otherwise(salt_toggled)
    hits = _filter_postings(
        select_as(postings, line="line", posting=salted_posting), threshold
    )
    hits = hits.withColumn("least", F.min("line").over(Window.partitionBy(_key())))
    hits = hits.withColumn(
        "posting", when(_is_hot_key(), salt_toggled).otherwise(posting)
    )
    hits = hits.join(hot_keys, _key() == col("key"), "left")

    size, _ = _unpack_size_and_position()
    hit_counts = hits.groupBy(
        "line", size.alias("size"), coalesce("leader", "least").alias("cell")
    ).count()
    hit_counts = hit_counts.withColumn(
        "hits", F.sum("count").over(Window.partitionBy("line"))
    )
    min_hits = least(col("size") - _max_missing_bigrams(col("size"), threshold), lit(2))
    return hit_counts.filter(col("hits") >= min_hits).select("cell", "line", "size")


def _filter_postings(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep postings that have a hot key or pass the length and positional filters against another in their list."""
    (size, position), (other_size, other_position) = _unpack_size_and_position(
        "a.posting"
    ), _unpack_size_and_position("b.posting")
    # Before the second shared bigram, all but one of the shared tokens are followed by a token that is not shared.
    prefix_overlap = least(
        position, other_position, floor((position + other_position + 1) / 3)
    )
    max_overlap = prefix_overlap + least(size - position, other_size - other_position)
    # Capping only brings the sizes of long lines closer together, so the length filter has no false negatives.
    is_capped = greatest(size, other_size) == _MAX_ENCODED_SIZE
    passes_filters = _passes_length_filter(size, other_size, threshold) & (
        is_capped | _meets_jaccard_threshold(max_overlap, size, other_size, threshold)
    )
    is_hit = when(expr("a.line = b.line"), _is_hot_key("a.posting")).otherwise(
        passes_filters
    )
    join_condition = (_key("a.posting") == _key("b.posting")) & is_hit
    return postings.alias("a").join(postings.alias("b"), join_condition, "left_semi")


def _find_duplicate_lines(
    candidates: DataFrame, lines: DataFrame, threshold: Fraction, chunk_lines: int
) -> DataFrame:
    """Return the lines that match an earlier line in the same cell.

    Large cells are split into chunks. In a group of near duplicates, almost every line finds a match in its own chunk.
    Only the unmatched lines are compared against the other chunks selected by ``_promising_chunks``.
    """
    cell_sizes = store(
        candidates.groupBy("cell")
        .agg(count("*").alias("members"))
        .filter("members > 1")
    )
    assignments = candidates.join(cell_sizes, "cell").withColumn(
        "chunks", ceil(col("members") / chunk_lines)
    )
    size = when(col("size") < _MAX_ENCODED_SIZE, col("size")).otherwise(
        F.size(array_distinct(_words()))
    )
    chunk = pmod(xxhash64("line"), "chunks")
    members = store(
        lines.join(assignments, "line").withColumns({"size": size, "chunk": chunk})
    )

    def repartition_and_hash(df: DataFrame) -> DataFrame:
        """Shuffle lines as text, then hash them. The explode stops Spark from rehashing for every pair in the join."""
        hashes = when(
            col("members") > SMALL_GROUP_LINES, array_distinct(_token_hashes())
        )
        hashed = df.repartition("cell", "chunk").withColumn(
            "hashes", explode(array(hashes))
        )
        return hashed.withColumn("bits", explode(array(_xor_bitmap(col("hashes")))))

    def find_matches(probes: DataFrame, references: DataFrame) -> DataFrame:
        """Return probes with an earlier match, verified on words. Larger cells prefilter by bitmap, then by hashes."""
        sizes = (col("a.size"), col("b.size"))
        words = (_words("a.content"), _words("b.content"))
        is_eligible = expr(
            "a.line != b.line AND b.first < a.first"
        ) & _passes_length_filter(*sizes, threshold)
        # array_except builds one hash set, whereas array_intersect builds two.
        hash_overlap = sizes[0] - F.size(array_except("a.hashes", "b.hashes"))
        word_overlap = sizes[0] - F.size(array_except(*words))
        passes_bitmap = _passes_bitmap_filter(["bits"], threshold)
        passes_prefilters = col("a.hashes").isNull() | (
            passes_bitmap & _meets_jaccard_threshold(hash_overlap, *sizes, threshold)
        )
        is_similar = when(
            is_eligible & passes_prefilters,
            _meets_jaccard_threshold(word_overlap, *sizes, threshold),
        )
        join_condition = expr("a.cell = b.cell AND a.chunk = b.chunk") & is_similar
        matches = (
            repartition_and_hash(probes)
            .alias("a")
            .join(
                repartition_and_hash(references).alias("b"), join_condition, "left_semi"
            )
        )
        return matches.select("line", "first")

    intra_chunk_matches = store(find_matches(members, members))
    large_cell_members = members.filter("chunks > 1")
    cross_chunk_probes = large_cell_members.drop("chunk").join(
        store(_promising_chunks(large_cell_members, intra_chunk_matches, threshold)),
        ["cell", "line"],
    )
    return intra_chunk_matches.union(
        find_matches(cross_chunk_probes, large_cell_members)
    )


def _promising_chunks(
    members: DataFrame, settled: DataFrame, threshold: Fraction
) -> DataFrame:
    """For each line not in ``settled``, return the other chunks of its cell that may hold an earlier similar line.

    The join compares bitmaps instead of text. Each distinct token flips one bit, so shared tokens cancel out and two
    lines differ in at least as many tokens as bits (Sandes, Teodoro and Melo, "Bitmap Filter", 2017).
    """

    def build_bitmap_column(part: int) -> Column:
        part_hashes = F.filter(
            "hashes",
            lambda token: pmod(shiftright(token, 6), lit(len(_BITMAP_COLUMNS))) == part,
        )
        return _xor_bitmap(part_hashes).alias(_BITMAP_COLUMNS[part])

    hashed = members.withColumn("hashes", array_distinct(_token_hashes()))
    bitmaps = store(
        hashed.select(
            "cell",
            "chunk",
            "chunks",
            "line",
            "size",
            "first",
            *map(build_bitmap_column, range(len(_BITMAP_COLUMNS))),
        )
    )
    other_chunk = explode(
        array_remove(sequence(lit(0), col("chunks") - 1), col("chunk"))
    )
    probes = bitmaps.join(settled, "line", "left_anti").withColumn("chunk", other_chunk)

    passes_bitmap = _passes_bitmap_filter(_BITMAP_COLUMNS, threshold)
    join_condition = expr("a.cell = b.cell AND a.chunk = b.chunk") & when(
        passes_bitmap, expr("b.first < a.first")
    )
    return (
        probes.alias("a")
        .join(bitmaps.alias("b"), join_condition, "left_semi")
        .select("cell", "line", "chunk")
    )


def _xor_bitmap(hashes: Column) -> Column:
    """Build a 64-bit bitmap by flipping one bit for each element of ``hashes``."""
    one = lit(1).cast("long")
    zero = lit(0).cast("long")

    def flip_bit(acc: Column, token: Column) -> Column:
        return acc.bitwiseXOR(
            call_function("shiftleft", one, token.bitwiseAND(63).cast("int"))
        )

    return aggregate(hashes, zero, flip_bit)


def _passes_bitmap_filter(bitmap_columns: Sequence[str], threshold: Fraction) -> Column:
    """Check whether the Hamming distance between the bitmaps of lines ``a`` and ``b`` allows them to be similar."""
    size = col("a.size")
    other_size = col("b.size")
    hamming_distance = sum(
        expr(f"bit_count(a.{part} ^ b.{part})") for part in bitmap_columns
    )
    return _meets_jaccard_threshold(
        (size + other_size - hamming_distance) / 2, size, other_size, threshold
    )


def _passes_length_filter(
    size: Column, other_size: Column, threshold: Fraction
) -> Column:
    return _meets_jaccard_threshold(
        least(size, other_size), size, other_size, threshold
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    """Check whether ``overlap`` shared tokens are enough to meet the Jaccard threshold, using integer arithmetic."""
    total_size = size.cast("long") + other_size
    return (
        overlap.cast("long") * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )
