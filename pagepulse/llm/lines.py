"""Removing lines that repeat, exactly or nearly, anywhere in a corpus.

A line is normalised to its lower-case runs of letters and digits, joined by single spaces. Two
lines are linked if they are within a small edit distance. Of each connected group, only the
earliest occurrence stays.

Links are sought among distinct lines, within buckets. Very short lines meet under what is left of
them after deletions, which finds every link. Longer ones meet if they agree in a band of MinHashes
of their n-grams. That finds nearly every link, but can miss one whose edits are spread so densely
that few n-grams survive. Every link is verified, so none is false.

To spare a large family of variants its pairs, neighbours in fingerprint order are verified first,
which connects most of it. Only pairs that could still join two groups are verified after that,
which changes no group. Lines that look alike without being linked, as those around a common passage
do, still have to be compared pair by pair. That happens in tiles of bounded size, and only the
links leave a tile. Only built-in functions are used.

Buckets and pairs can take many times the room of the text. They are therefore worked off in passes,
each of which shuffles less than the text and frees its files before the next one starts.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_repeat,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    lower,
    octet_length,
    overlay,
    pmod,
    posexplode,
    regexp_extract_all,
    repeat,
    replace,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pagepulse.functions.frames import union_all
from pagepulse.llm.documents import DOC_KEY, with_doc_key, bind_once
from pagepulse.llm.skew import (
    TILE_KEY,
    partition_into_tiles,
    merge_groups,
    repartition_and_sort,
)
from pagepulse.operators.joins import disable_broadcast
from pagepulse.runtime import materialize, scratch_tables

# Letters, numbers and marks, grouped so that one test settles nearly every character.
_LETTERS_AND_DIGITS = r"[\p{LD}[\p{N}\p{M}]]+"
_LINE_KEY = [*DOC_KEY, "line_no"]
_PAIR_KEY = ["line", "other_line"]

# Longer lines have too many ways to lose characters for a bucket each.
_SHORT_LINE_LENGTH = 14
# Up to these lengths, the edit distance costs less than trying its upper bounds first: for likely
# links, and for unlikely ones, where the bounds seldom help and the distance gives up early.
_CHEAP_VERIFY_LENGTH = 160
_CHEAP_VERIFY_LENGTH_UNLIKELY = 4000
# The most lines that a side of a tile should have.
_BLOCK_ROWS = 512
# Crowded buckets are divided in so many ways. A few connect the parts of a family, and each further
# one would give its lines new neighbours to verify.
_DIVISIONS = 4
# The bytes in an n-gram, by the line length from which they apply. Unrelated long lines would share
# most of their short n-grams.
_NGRAM_WIDTHS = {0: 2, 25: 3, 49: 4, 97: 5, 193: 6, 769: 8}

_NUM_HASHES = 48
_NUM_DRAWS = 4 * _NUM_HASHES
# A band starts at each MinHash. With these offsets, two bands have at most one in common.
_BAND_OFFSETS = (0, 1, 3, 7)
# MinHashes have 16 bits and are stored four to a long. A fingerprint holds four bits of each.
_PACKED_HASH_COLUMNS = [f"pack{n}" for n in range(_NUM_HASHES // 4)]
_FINGERPRINT_COLUMNS = [f"print{n}" for n in range(_NUM_HASHES // 16)]
_LOW_NIBBLE_MASK = 0x000F000F000F000F
_LOW_BIT_MASK = 0x1111111111111111

# What a pass may shuffle: a share of the distinct lines' text, unless that is little anyway.
_PASS_SIZE_RATIO = 0.7
_MIN_PASS_BYTES = 64 << 20
# The compressed size of a line's entry in a bucket, with its fingerprint.
_MEMBER_BYTES = 50
# In a tile, it also has its text and the lists of its buckets and neighbours.
_TILED_BYTES = _MEMBER_BYTES + 8 * _NUM_HASHES

_Materializer = Callable[[DataFrame], DataFrame]


def dedup_lines(
    docs: DataFrame,
    max_distance: int = 32,
    min_similarity: float = 0.8,
    bucket_rows: int = 4096,
    pass_bytes: int | None = None,
) -> DataFrame:
    """Remove every line that is not the earliest of its group, by document and then by position.

    Lines end at ``\\n``. Those without a letter or digit always stay, and what stays is unchanged.
    A text may end up empty, but a null text stays null. Normalised lines are taken as equal if
    their 64-bit hashes are. Null ids, repeated rows, further columns and empty tables follow the
    rules of the package.

    Args:
        docs: The documents.
        max_distance: Lines whose fingerprints differ in more of the 48 MinHashes are not verified.
        min_similarity: The least value of 1 - edit distance / length of the longer line.
        bucket_rows: Larger buckets are divided among tasks. It changes no result.
        pass_bytes: About how much a pass over buckets or pairs shuffles; by default less than
            the text of the distinct lines. It changes no result.

    Returns:
        ``doc_id``, the remaining ``text``, ``n_lines`` of the input, ``removed_lines`` (numbered
        from 0), and the unchanged ``document``.
    """
    documents = with_doc_key(docs)
    normalised = _extract_normalised_lines(documents)
    is_close = _is_candidate_pair(max_distance, min_similarity)
    with scratch_tables(docs.sparkSession) as store:
        with scratch_tables(docs.sparkSession) as briefly:
            distinct = normalised.select("line", "content").dropDuplicates(["line"])
            sketches = briefly(_compute_minhashes(distinct, min_similarity))
            pass_bytes = pass_bytes or _default_pass_bytes(sketches)
            crowded = _find_skewed_buckets(
                sketches, min_similarity, bucket_rows, pass_bytes, briefly
            )
            members = union_all(
                [
                    store(
                        _filter_candidate_lines(
                            _split_skewed_bucket(rows, crowded), is_close
                        )
                    )
                    for rows in _bucket_passes(sketches, min_similarity, pass_bytes)
                ]
            )
            involved = briefly(members.select("line").distinct())
            prints = sketches.select("line", "width", *_fingerprint_columns())
            blanks = sketches.filter("short IS NOT NULL").select(
                "line", *_zero_fingerprint_columns()
            )
            prints = store(prints.union(blanks).join(involved, "line", "semi"))
            groups = store(involved.withColumn("group", col("line")))
        lines = store(normalised.drop("content"))
        spelled = store(
            _fetch_line_content(lines.join(groups, "line", "semi"), documents, store)
        )

        neighbours = _split_by_hash(
            store(_neighbour_pairs(members)), "line", col("length"), pass_bytes
        )
        links = union_all(
            [store(_similar(some, spelled, min_similarity)) for some in neighbours]
        )
        groups = store(merge_groups(groups, links))

        unsettled = _filter_unresolved_buckets(members, groups, pass_bytes, store)
        profiles = (
            _build_line_profiles(unsettled)
            .join(prints, ["line", "width"])
            .join(spelled, "line")
        )
        profiles = store(profiles.withColumn("letters", _letter_counts(col("content"))))
        tiles = store(_build_tiles(unsettled, min(bucket_rows, _BLOCK_ROWS)))
        is_link = _passes_letter_count_filter(
            min_similarity
        ) & _is_within_edit_distance(min_similarity, _CHEAP_VERIFY_LENGTH_UNLIKELY)
        links = union_all(
            [
                store(_find_links_in_tiles(some, profiles, is_close, is_link))
                for some in _split_by_hash(
                    tiles, "tile", col("length") + _TILED_BYTES, pass_bytes
                )
            ]
        )
        groups = store(merge_groups(groups, links).filter("line != group"))
        grouped = lines.join(groups, "line", "left").select(
            *_LINE_KEY, coalesce("group", "line").alias("group")
        )
        removals = materialize(_find_duplicate_lines(store(grouped), store))

    text = col("document.text")
    removed = col("removed_lines")
    return documents.join(removals, DOC_KEY, "left").select(
        "doc_id",
        when(removed.isNull(), text)
        .otherwise(_remove_lines(text, removed))
        .alias("text"),
        F.size(split(coalesce(text, lit("")), "\n")).cast("long").alias("n_lines"),
        coalesce(removed, array()).alias("removed_lines"),
        "document",
    )


def _normalise_line(line: Column) -> Column:
    return array_join(regexp_extract_all(lower(line), lit(_LETTERS_AND_DIGITS), 0), " ")


def _extract_normalised_lines(documents: DataFrame) -> DataFrame:
    """The place, normalised ``content`` and its hash (``line``) of every line that has a word."""
    return (
        documents.select(
            *DOC_KEY, posexplode(split("text", "\n")).alias("line_no", "raw")
        )
        .filter(col("raw").rlike(_LETTERS_AND_DIGITS))
        .select(*_LINE_KEY, _normalise_line(col("raw")).alias("content"))
        .withColumn("line", xxhash64("content"))
    )


def _max_edit_distance(longer: Column, min_similarity: float) -> Column:
    return floor(longer * (1 - min_similarity) + 1e-9).cast("int")


def _compute_minhashes(distinct: DataFrame, min_similarity: float) -> DataFrame:
    """The MinHashes of each line, and the content of a ``short`` one.

    A line has a row for its own ``width`` of n-grams, and for that of any shorter line that it
    could be linked with. The n-grams' hashes are dealt into bins from the lowest up, and the first
    in each bin is a MinHash. If they are few, they are hashed anew and dealt again. A bin that
    still stays empty takes the lowest of all.
    """
    length, width = col("length"), col("width")
    shortest = length - _max_edit_distance(length, min_similarity)

    def step(size: Column) -> Column:
        return sum((size >= start).cast("int") for start in _NGRAM_WIDTHS) - 1

    def hashed(text: Column) -> Column:
        starts = sequence(lit(1), F.length(text) - width + 1)
        return transform(starts, lambda at: F.hash(substring(text, at, width)))

    def rehashed(turn: Column) -> Column:
        return transform("hashes", lambda value: F.hash(value, turn))

    def minimum(number: int) -> str:
        at = f"greatest(int(array_position(bins, {number})), 1)"
        # The lowest four bits follow from the bin, so they tell no lines apart.
        return f"shiftright(element_at(draws, {at}), 4) & 65535L"

    padding = repeat(lit(" "), width - 1)
    # Unlike text, bytes are sliced without walking them from their start.
    hashes = bind_once(concat(padding, "content", padding).cast("binary"), hashed)
    turns = sequence(lit(1), (_NUM_DRAWS / F.size("hashes")).cast("int"))
    enough = when(F.size("hashes") >= _NUM_DRAWS, col("hashes")).otherwise(
        concat("hashes", flatten(transform(turns, rehashed)))
    )
    bins = transform("draws", lambda value: pmod(value, lit(_NUM_HASHES)))
    packs = (
        " | ".join(f"shiftleft({minimum(4 * at + n)}, {16 * n})" for n in range(4))
        + f" AS {name}"
        for at, name in enumerate(_PACKED_HASH_COLUMNS)
    )
    # The lambda keeps the packs out of a whole-stage method, too long for the JVM to compile.
    short = bind_once(
        col("content"), lambda content: when(length <= _SHORT_LINE_LENGTH, content)
    )
    return (
        distinct.withColumn("length", F.length("content"))
        .withColumn("step", explode(sequence(step(shortest), step(length))))
        .withColumn("width", lit(list(_NGRAM_WIDTHS.values()))[col("step")])
        .withColumn("hashes", sort_array(array_distinct(hashes)))
        .withColumn("draws", F.slice(enough, 1, _NUM_DRAWS))
        .withColumn("bins", bins)
        .select("line", "width", "length", short.alias("short"), *map(expr, packs))
    )


def _fingerprint_columns() -> list[Column]:
    bits = [
        f"shiftleft({pack} & {_LOW_NIBBLE_MASK}, {n % 4 * 4})"
        for n, pack in enumerate(_PACKED_HASH_COLUMNS)
    ]
    return [
        expr(" | ".join(bits[4 * at : 4 * at + 4])).alias(name)
        for at, name in enumerate(_FINGERPRINT_COLUMNS)
    ]


def _zero_fingerprint_columns() -> list[Column]:
    return [
        lit(0).alias("width"),
        *(lit(0).cast("long").alias(name) for name in _FINGERPRINT_COLUMNS),
    ]


def _collect_sum(rows: DataFrame, amount: Column) -> float:
    return rows.agg(F.sum(amount)).first()[0] or 0


def _default_pass_bytes(sketches: DataFrame) -> int:
    return max(
        _MIN_PASS_BYTES, int(_PASS_SIZE_RATIO * _collect_sum(sketches, col("length")))
    )


def _split_by_hash(
    rows: DataFrame, key: str, size: Column, pass_bytes: int
) -> list[DataFrame]:
    """Divide rows by a ``key`` that is a hash, so that each slice's ``size`` fits into a pass."""
    count = max(1, ceil(_collect_sum(rows, size) / pass_bytes))
    return [rows.filter(pmod(key, lit(count)) == number) for number in range(count)]


def _bucket_passes(
    sketches: DataFrame, min_similarity: float, pass_bytes: int
) -> Iterator[DataFrame]:
    """Every line under each of its buckets, some whole buckets at a time."""
    count = min(
        _NUM_HASHES, ceil(sketches.count() * _NUM_HASHES * _MEMBER_BYTES / pass_bytes)
    )
    for first in range(count):
        yield _band_buckets(sketches, range(first, _NUM_HASHES, count))
    deleted = _deletion_buckets(sketches, min_similarity)
    yield from _split_by_hash(deleted, "bucket", lit(_MEMBER_BYTES), pass_bytes)


def _band_buckets(sketches: DataFrame, bands: range) -> DataFrame:
    def minimum(offset: int) -> str:
        number = f"(band + {offset}) % {_NUM_HASHES}"
        return f"shiftright(packs[int({number} div 4)], {number} % 4 * 16) & 65535"

    described = ["line", "width", "length"]
    bucket = expr(f"xxhash64(band, width, {', '.join(map(minimum, _BAND_OFFSETS))})")
    return (
        sketches.select(
            *described,
            *_fingerprint_columns(),
            array(*_PACKED_HASH_COLUMNS).alias("packs"),
        )
        .withColumn("band", explode(lit(list(bands))))
        .select(*described, *_FINGERPRINT_COLUMNS, bucket.alias("bucket"))
    )


def _deletion_buckets(sketches: DataFrame, min_similarity: float) -> DataFrame:
    """Short lines by what their allowed deletions leave. Their blank fingerprints bar no pair."""

    def shortened(text: Column) -> Column:
        places = sequence(lit(1), F.length(text) + 1)
        return transform(places, lambda at: overlay(text, lit(""), at, 1))

    remains = aggregate(
        array_repeat(lit(0), _max_edit_distance(col("length"), min_similarity)),
        array("short").cast("array<string>"),
        lambda texts, _: array_distinct(flatten(transform(texts, shortened))),
    )
    return (
        sketches.filter("short IS NOT NULL")
        .select("line", "length", explode(remains).alias("rest"))
        .select(
            "line",
            "length",
            *_zero_fingerprint_columns(),
            xxhash64("rest").alias("bucket"),
        )
    )


def _find_skewed_buckets(
    sketches: DataFrame,
    min_similarity: float,
    bucket_rows: int,
    pass_bytes: int,
    store: _Materializer,
) -> DataFrame:
    """The buckets that are too large for a task, and the number of ``parts`` for each."""
    # Sizes only decide how the work is divided, so an estimate from some of the lines will do.
    stride = max(1, bucket_rows // 64)
    sample = sketches.filter(pmod("line", lit(stride)) == 0)
    parts = F.ceil(F.count("*") * stride / bucket_rows).alias("parts")
    return union_all(
        [
            store(rows.groupBy("bucket").agg(parts).filter("parts > 1"))
            for rows in _bucket_passes(sample, min_similarity, pass_bytes)
        ]
    )


def _split_skewed_bucket(rows: DataFrame, crowded: DataFrame) -> DataFrame:
    """Replace ``bucket`` by ``cell``: all of it, or a part of it if it is the ``crowded`` one."""
    bucket, parts = col("bucket"), col("parts")
    division = pmod(bucket, lit(_DIVISIONS))
    part = xxhash64(bucket, pmod(xxhash64(division, "line"), parts))
    return (
        rows.join(crowded, "bucket", "left")
        .withColumn("cell", coalesce(when(parts > 1, part), bucket))
        .withColumn("crowded", when(parts > 1, bucket))
        .drop("bucket", "parts")
    )


def _filter_candidate_lines(cells: DataFrame, is_close: Column) -> DataFrame:
    """Lines by ``bucket``, without those that plainly have no partner there.

    ``other_line`` is the one before it in fingerprint order, if the two are close.
    """
    is_partner = (col("line") != col("other_line")) & is_close
    # Both sides use every column, so that one shuffle serves them both.
    stays = when(col("crowded") == col("other_crowded"), True).otherwise(
        is_partner & (col("width") == col("other_width"))
    )
    others = disable_broadcast(_with_other_prefix(cells))
    order = Window.partitionBy("cell").orderBy(*_FINGERPRINT_COLUMNS, "line")
    names = ("line", "length", *_FINGERPRINT_COLUMNS)
    return (
        cells.join(others, (col("cell") == col("other_cell")) & stays, "semi")
        .withColumns({f"other_{name}": lag(name).over(order) for name in names})
        .withColumn("bucket", coalesce("crowded", "cell"))
        .withColumn("other_line", when(is_close, col("other_line")))
        .select("bucket", "width", "length", *_PAIR_KEY)
    )


def _fetch_line_content(
    lines: DataFrame, documents: DataFrame, store: _Materializer
) -> DataFrame:
    """The normalised ``content`` of each distinct line, read from one place where it occurs."""
    places = lines.groupBy("line").agg(F.min(struct(*_LINE_KEY)).alias("place"))
    wanted = (
        places.select("line", "place.*")
        .groupBy(*DOC_KEY)
        .agg(collect_list(struct("line", "line_no")).alias("wanted"))
    )

    def picked(all_lines: Column) -> Column:
        return transform(
            "wanted",
            lambda one: struct(one["line"], all_lines[one["line_no"]].alias("raw")),
        )

    found = documents.join(store(wanted), DOC_KEY).select(
        inline(bind_once(split("text", "\n"), picked)).alias("line", "raw")
    )
    return found.select("line", _normalise_line(col("raw")).alias("content")).distinct()


def _neighbour_pairs(members: DataFrame) -> DataFrame:
    """The close neighbours of all buckets, each pair once and with a ``length`` of theirs."""
    ends = least(*_PAIR_KEY).alias("line"), greatest(*_PAIR_KEY).alias("other_line")
    pairs = members.filter("other_line IS NOT NULL")
    return pairs.groupBy(*ends).agg(F.max("length").alias("length"))


def _similar(pairs: DataFrame, spelled: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs within the edit distance."""
    return (
        pairs.join(spelled, "line")
        .join(_with_other_prefix(spelled), "other_line")
        .filter(_is_within_edit_distance(min_similarity, _CHEAP_VERIFY_LENGTH))
        .select(*_PAIR_KEY)
    )


def _filter_unresolved_buckets(
    members: DataFrame, groups: DataFrame, pass_bytes: int, store: _Materializer
) -> DataFrame:
    """The members of the buckets that hold more than one ``group``."""
    found = []
    for some in _split_by_hash(members, "bucket", lit(_MEMBER_BYTES), pass_bytes):
        with scratch_tables(members.sparkSession) as briefly:
            grouped = briefly(some.join(groups, "line"))
            spans = grouped.groupBy("bucket").agg(
                (F.min("group") < F.max("group")).alias("mixed")
            )
            found.append(
                store(grouped.join(briefly(spans.filter("mixed")), "bucket", "semi"))
            )
    return union_all(found)


def _build_line_profiles(members: DataFrame) -> DataFrame:
    """Each line's ``buckets`` of one width, and the neighbours that it was ``tried`` with there."""
    return members.groupBy("line", "width").agg(
        sort_array(collect_set("bucket")).alias("buckets"),
        collect_set("other_line").alias("tried"),
    )


def _build_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    tiles = partition_into_tiles(
        members.drop("other_line"), ["bucket"], "group", "line", block_rows
    )
    return tiles.withColumn("tile", xxhash64("bucket", *TILE_KEY)).drop(*TILE_KEY)


def _find_links_in_tiles(
    tiles: DataFrame, profiles: DataFrame, is_close: Column, is_link: Column
) -> DataFrame:
    """The pairs of groups that the lines of a tile link.

    Two lines that share several buckets are verified in just one, which their hashes pick.
    """
    described = tiles.join(disable_broadcast(profiles), ["line", "width"])
    rows = repartition_and_sort(described, ["bucket", "tile"])
    line, other_line = map(col, _PAIR_KEY)
    together = expr(
        "bucket = other_bucket AND tile = other_tile AND group != other_group"
    )
    once = expr("side < other_side OR side = other_side AND line < other_line")
    tried = array_contains("tried", other_line) | array_contains("other_tried", line)
    shared = array_intersect("buckets", "other_buckets")
    picked = get(shared, pmod(line.bitwiseXOR(other_line), F.size(shared)).cast("int"))
    is_due = once & is_close & ~tried & (picked == col("bucket"))
    links = rows.join(
        disable_broadcast(_with_other_prefix(rows)), together & when(is_due, is_link)
    )
    return links.select("group", "other_group").distinct()


def _letter_counts(content: Column) -> Column:
    """How often a line holds a space, each of the letters a to z, and any other character."""

    def count(letter: Column) -> Column:
        return octet_length(content) - octet_length(replace(content, letter))

    def with_others(counts: Column) -> Column:
        return array_append(counts, F.length(content) - _array_sum(counts))

    return bind_once(transform(lit([" ", *ascii_lowercase]), count), with_others)


def _passes_letter_count_filter(min_similarity: float) -> Column:
    """False if a pair's ``letters`` rule out a link, as an edit supplies one of them at most."""
    gaps = _array_sum(
        zip_with("letters", "other_letters", lambda own, other: F.abs(own - other))
    )
    allowed = _max_edit_distance(greatest("length", "other_length"), min_similarity)
    return gaps + F.abs(col("length") - col("other_length")) <= 2 * allowed


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda total, one: total + one)


def _is_within_edit_distance(min_similarity: float, cheap_length: int) -> Column:
    """Whether a pair is within the edit distance, to which a common start or end adds nothing.

    If more than ``cheap_length`` lies between those, upper bounds are tried first.
    """
    content = col("content")
    other_content = col("other_content")
    allowed = _max_edit_distance(
        greatest(F.length(content), F.length(other_content)), min_similarity
    )

    def within(middles: Column) -> Column:
        first, second = middles[0], middles[1]
        longer = greatest(F.length(first), F.length(second))
        retyped = _positional_distance_bound(first, second)
        walked = _edit_distance_bound(first, second)
        bounded = (longer > cheap_length) & ((retyped <= allowed) | (walked <= allowed))
        exact = call_function("levenshtein", first, second, allowed) >= 0
        return (longer <= allowed) | bounded | exact

    rests = bind_once(
        array(content, other_content),
        lambda pair: _strip_common_affix(pair, at_start=True),
    )
    return bind_once(
        bind_once(rests, lambda pair: _strip_common_affix(pair, at_start=False)), within
    )


def _strip_common_affix(pair: Column, at_start: bool) -> Column:
    """Two texts without their longest common start, or else end, which is found by halving."""
    shorter = least(F.length(pair[0]), F.length(pair[1]))

    def extended(common: Column, power: Column) -> Column:
        size = common + call_function("shiftleft", lit(1), power)
        first, second = (
            substring(pair[side], 1 if at_start else -size, size) for side in (0, 1)
        )
        return when((size <= shorter) & (first == second), size).otherwise(common)

    def without(common: Column) -> Column:
        start = common + 1 if at_start else 1
        return transform(
            pair, lambda text: substring(text, start, F.length(text) - common)
        )

    powers = sequence(F.length(F.bin(shorter)) - 1, lit(0), lit(-1))
    return bind_once(aggregate(powers, lit(0), extended), without)


def _positional_distance_bound(first: Column, second: Column) -> Column:
    """A cruder but quicker upper bound of the edit distance: no word may change its place."""

    def cost(word: Column, other: Column) -> Column:
        return when(word == other, 0).otherwise(
            greatest(F.length(word), F.length(other)) + 1
        )

    return _array_sum(zip_with(split(first, " "), split(second, " "), cost))


def _edit_distance_bound(first: Column, second: Column) -> Column:
    """An upper bound of the edit distance, in linear time: skip or retype the words that differ."""

    def walk(lines: Column) -> Column:
        def step(state: Column, _: Column) -> Column:
            def advance(own: int, other: int, cost: Column | int) -> Column:
                return array(state[0] + own, state[1] + other, state[2] + cost)

            word, next_word, other_word, next_other = (
                get(lines[side], state[side] + ahead)
                for side in (0, 1)
                for ahead in (0, 1)
            )
            return (
                when(word.eqNullSafe(other_word), advance(1, 1, 0))
                .when(next_word == other_word, advance(1, 0, F.length(word) + 1))
                .when(word == next_other, advance(0, 1, F.length(other_word) + 1))
                .otherwise(
                    advance(1, 1, greatest(F.length(word), F.length(other_word)) + 1)
                )
            )

        return aggregate(flatten(lines), lit([0, 0, 0]).cast("array<int>"), step)[2]

    return bind_once(array(split(first, " "), split(second, " ")), walk)


def _find_duplicate_lines(lines: DataFrame, store: _Materializer) -> DataFrame:
    """Per document, the numbers of the lines that are not the earliest of their ``group``."""
    place = struct(*_LINE_KEY)
    groups = lines.groupBy("group").agg(
        F.min(place).alias("first"), F.count("*").alias("n")
    )
    repeated = store(groups.filter(col("n") > 1).drop("n"))
    return (
        lines.join(repeated, "group")
        .filter(place != col("first"))
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list("line_no")).alias("removed_lines"))
    )


def _remove_lines(text: Column, removed: Column) -> Column:
    def remaining(lines: Column) -> Column:
        numbers = array_except(sequence(lit(0), F.size(lines) - 1), removed)
        return array_join(transform(numbers, lambda number: lines[number]), "\n")

    return bind_once(split(text, "\n"), remaining)


def _is_candidate_pair(max_distance: int, min_similarity: float) -> Column:
    """Whether the lengths and fingerprints of a pair are close enough to verify it."""

    def differing(name: str) -> Column:
        bits = col(name).bitwiseXOR(col(f"other_{name}"))
        folded = reduce(
            lambda so_far, by: so_far.bitwiseOR(shiftright(so_far, by)), (2, 1), bits
        )
        return bit_count(folded.bitwiseAND(_LOW_BIT_MASK))

    distance = sum(map(differing, _FINGERPRINT_COLUMNS))
    allowed = _max_edit_distance(greatest("length", "other_length"), min_similarity)
    return (F.abs(col("length") - col("other_length")) <= allowed) & (
        distance <= max_distance
    )


def _with_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(*(f"other_{name}" for name in rows.columns))
