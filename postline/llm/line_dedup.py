"""Line deduplication by a segment-partition edit join, in DataFrame functions only.

Short lines are compared by their characters, long ones by their words, so that
one changed word is one edit however long it is.  The edits allowed grow with a
line's length.

Two lines within a few edits of each other share, unchanged, at least one of
the segments that the shorter line is cut into.  So every line is found under
the keys of its own segments, and looks under the keys of the few stretches that
can line up with a segment of a shorter line.  Where lines meet, each is first
compared with the most frequent one; only lines that are not connected after
that are compared pair by pair.  Where many lines share a segment, as in
variants of one template, two of them are compared only if they also share one
of their units that are rarest there.  Pairs are verified with a banded
bit-parallel edit distance.

Lines that are equal or linked form a class, of which only the first line in the
corpus stays.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postline.llm.graph import components
from postline.llm.tables import documents, stored
from postline.operators.joins import broadcast_if_small

#: lines of so many words are compared by words
LONG_WORDS = 10
#: lines of fewer words are compared by characters; a few lengths are compared both ways, as edits may lead from one to the other
SHORT_WORDS = 12
_ENDLESS = 2**31 - 1
#: repeated lines that are broadcast, at most (three numbers each)
BROADCAST_LINES = 1_000_000
#: lines that share a segment are compared pair by pair up to this number
CROWD = 32
#: counters in which the units of a line are summed up
_COUNTERS = 12


class LengthClass(NamedTuple):
    """Lines of ``low`` to under ``high`` units equal others within ``edits`` that are up to ``longer`` units longer."""

    low: int
    high: int
    edits: int
    longer: int


CHARACTER_CLASSES = (LengthClass(10, 20, 1, 1), LengthClass(20, _ENDLESS, 2, 2))
WORD_CLASSES = (
    LengthClass(LONG_WORDS, 20, 1, 1), LengthClass(20, 30, 2, 2), LengthClass(30, 40, 3, 3), LengthClass(40, _ENDLESS, 4, 4),
)


def edits_allowed(size: Column, classes: tuple[LengthClass, ...]) -> Column:
    """The edits that a line of so many units allows; null if it must be equal."""
    edits = F.lit(None).cast("int")
    for low, high, allowed, _ in classes:
        edits = F.when((size >= low) & (size < high), allowed).otherwise(edits)
    return edits


def _probes(edits: int, longer: int) -> list[list[int]]:
    """The stretches in which a line may hold a segment of one that is as long or a little shorter.

    Each is given by how much shorter the other line is, the segment's number,
    how far it has moved, and ``edits``.  The edits before a segment, and those
    after it, bound how far it can have moved; only places allowed by both count.
    """
    return [
        [less, number, move, edits]
        for less in range(longer + 1)
        for number in range(edits + 1)
        for move in range(max(-number, less - edits + number), min(number, less + edits - number) + 1)
    ]


def _end_probes(low: int, edits: int) -> list[list[int]]:
    """The stretches in which a line may hold a segment of one that has ``low`` units or more.

    Each is given by ``edits``, the segment's place in its line, its place here
    and its length; places before 0 count from the end.  Segments lie side by
    side at both ends of a line.  If the first ``edits // 2 + 1`` hold more than
    ``edits // 2`` edits, the last ones, one for each edit left and one more, hold
    fewer edits than there are segments.  On either side there is then an unchanged
    segment with as many edits before it, seen from that end, as segments, and it
    has moved by so many places at most.
    """
    length, first = low // (edits + 1), edits // 2 + 1
    places = [(n, n * length) for n in range(first)] + [(n, -(n + 1) * length) for n in range(edits + 1 - first)]
    return [[edits, place, place + move, length] for n, place in places for move in range(-n, n + 1)]


def _by_size(size: Column, classes: tuple[LengthClass, ...], probes: Callable[[LengthClass], list[list[int]]]) -> Column:
    """The probes of all classes in which a line of so many units can be the longer one of two; null if there are none."""
    edges = sorted({c.low for c in classes} | {min(c.high + c.longer, _ENDLESS) for c in classes})
    found = F.lit(None)
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        wanted = [p for c in classes if c.low <= low < c.high + c.longer for p in probes(c)]
        found = F.when((size >= low) & (size < high), F.lit(wanted)).otherwise(found)
    return found


def word_keys(lines: DataFrame) -> DataFrame:
    """(id, key, own, by_word) for all stretches that a line's words may share as a segment; ``own`` as in ``character_keys``."""
    size = F.size("words")
    rows = lines.where(size >= LONG_WORDS).select(
        "id", "n", "words", F.explode(_by_size(size, WORD_CLASSES, lambda c: _end_probes(c.low, c.edits))).alias("p")
    )
    edits, place, start, length = (F.get("p", F.lit(i)) for i in range(4))
    stretch = F.slice("words", F.when(place < 0, start).otherwise(start + 1), length)
    return rows.select(
        "id", F.xxhash64(F.lit("words"), edits, place, stretch).alias("key"),
        F.when((place == start) & (edits == edits_allowed(size, WORD_CLASSES)), F.col("n")).otherwise(0).alias("own"),
        F.lit(True).alias("by_word"),
    )


def character_keys(lines: DataFrame) -> DataFrame:
    """(id, key, own, by_word) for all stretches that a line's characters may share as a segment.

    ``own`` is how often the line occurs if it is a segment of its own, else 0.
    """
    name, classes = "characters", CHARACTER_CLASSES
    size = F.size(name)
    # one row for each stretch first: its key is then plain arithmetic on columns
    rows = lines.where(size >= classes[0].low).select(
        "id", "n", name, F.explode(_by_size(size, classes, lambda c: _probes(c.edits, c.longer))).alias("p")
    )
    less, number, move, edits = (F.get("p", F.lit(i)) for i in range(4))
    rows = rows.select("id", "n", name, (size - less).alias("other"), number.alias("number"), move.alias("move"), (edits + 1).alias("parts"))
    length, longer = F.floor(F.col("other") / F.col("parts")).cast("int"), F.col("other") % F.col("parts")
    after = F.col("parts") - F.col("number")  # of so many segments the last ones are longer by one
    start = length * F.col("number") + F.greatest(F.lit(0), longer - after) + F.col("move")
    stretch = F.slice(name, start + 1, length + (after <= longer).cast("int"))
    return rows.where(edits_allowed(F.col("other"), classes) + 1 == F.col("parts")).select(
        "id", F.xxhash64(F.lit(name), "number", "other", stretch).alias("key"),
        F.when((F.col("other") == size) & (F.col("move") == 0), F.col("n")).otherwise(0).alias("own"),
        F.lit(False).alias("by_word"),
    )


def with_units(lines: DataFrame) -> DataFrame:
    """``lines`` (line, ...) with 64-bit hashes of their words (``words``) and, for short lines, of their ``characters``.

    They are columns of their own, so that they are made once and not wherever they are used.
    """
    parts = F.split("line", " ")
    characters = F.when(F.size(parts) < SHORT_WORDS, F.transform(F.split("line", ""), lambda c: F.xxhash64(c)))
    return lines.select("*", F.transform(parts, lambda w: F.xxhash64(w)).alias("words"), characters.alias("characters"))


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two arrays of characters or words are within ``edits`` edits.

    Their lengths differ by ``edits`` at most, and neither is shorter than that.

    The differences between neighbouring cells of the distance table are kept
    as bits, for the cells up to ``edits`` off the diagonal, and one step
    computes a whole column.  The band moves down with each step until it
    reaches the last unit of ``a``; from there its last row is followed.
    """
    mask, top = (1 << 2 * edits + 1) - 1, 1 << 2 * edits
    rows = F.size(a)
    flags = F.array(*(F.lit(1 << k) for k in range(2 * edits + 1)))

    def column(unit: Column, i: Column) -> Column:
        """Which units of ``a`` in the band equal ``unit``, and where the last row lies in the band."""
        same = reduce(
            Column.bitwiseOR,
            (F.when(F.get(a, i - edits + k) == unit, F.lit(1 << k)).otherwise(F.lit(0)) for k in range(2 * edits + 1)),
        )
        last = F.when(i >= rows - edits, F.get(flags, rows - 1 - i + edits)).otherwise(F.lit(0))
        return F.struct(same.alias("same"), last.alias("last"))

    def advance(s: Column, x: Column) -> Column:
        diagonal = (
            (x.same.bitwiseAND(s.up) + s.up).bitwiseXOR(s.up).bitwiseOR(x.same).bitwiseOR(s.down).bitwiseAND(F.lit(mask))
        )
        more = s.down.bitwiseOR(F.lit(mask).bitwiseXOR(diagonal.bitwiseOR(s.up)))
        fewer = diagonal.bitwiseAND(s.up)
        moved = F.shiftright(diagonal, 1)
        change = (
            F.when(x.last == 0, F.when(diagonal < top, 1).otherwise(0))
            .when(more.bitwiseAND(x.last) != 0, 1)
            .when(fewer.bitwiseAND(x.last) != 0, -1)
            .otherwise(0)
        )
        return F.struct(
            fewer.bitwiseOR(F.lit(mask).bitwiseXOR(moved.bitwiseOR(more))).alias("up"),
            moved.bitwiseAND(more).alias("down"),
            (s.distance + change).alias("distance"),
        )

    start = F.struct(F.lit(mask >> edits << edits).alias("up"), F.lit(0).alias("down"), F.lit(edits).alias("distance"))
    return F.aggregate(F.transform(b, column), start, advance, lambda s: s.distance) <= edits


def _near(x: Column, y: Column, classes: tuple[LengthClass, ...]) -> Column:
    """Whether two lines, given as units, are within the edits that the shorter one allows."""
    short, gap = F.least(F.size(x), F.size(y)), F.abs(F.size(x) - F.size(y))
    near = F.lit(False)
    for low, high, edits, longer in classes:
        # each unit that the other line lacks takes an edit; counting them first spares most unlike lines the rest
        few = (gap <= longer) & (F.size(F.array_except(x, y)) <= edits) & (F.size(F.array_except(y, x)) <= edits)
        near = F.when((short >= low) & (short < high), few & within_edits(x, y, edits)).otherwise(near)
    return near


def unit_counts(units: Column) -> Column:
    """How many units fall to each of twelve counters, modulo 32, packed into one long."""

    def count(i: int) -> Column:
        return F.size(F.filter(units, lambda u: F.pmod(u, F.lit(_COUNTERS)) == i)) % 32

    counts = [count(i) for i in range(_COUNTERS)]
    return reduce(Column.__add__, (F.shiftleft(n.cast("long"), 5 * i) for i, n in enumerate(counts)))


def counts_allow(a: Column, b: Column, edits: Column) -> Column:
    """Not true for lines whose counters alone need more than ``edits`` edits."""

    def count(x: Column, i: int) -> Column:
        return F.shiftright(x, 5 * i).bitwiseAND(F.lit(31))

    gaps = (F.abs(count(a, i) - count(b, i)) for i in range(_COUNTERS))
    return reduce(Column.__add__, (F.least(g, 32 - g) for g in gaps)) <= 2 * edits


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those ``pairs`` (a, b) whose lines in ``texts`` (id, words, characters) are nearly equal."""
    left, right = (texts.select(F.col("id").alias(n), *(F.col(c).alias(f"{c}_{n}") for c in ("words", "characters"))) for n in "ab")
    by_word = _near(F.col("words_a"), F.col("words_b"), WORD_CLASSES)
    both = F.col("characters_a").isNotNull() & F.col("characters_b").isNotNull()
    by_character = F.when(both, _near(F.col("characters_a"), F.col("characters_b"), CHARACTER_CLASSES)).otherwise(False)
    return pairs.join(left, "a").join(right, "b").where(by_word | by_character).select("a", "b")


def _apart(rows: DataFrame, *group: str) -> DataFrame:
    """The ``rows`` (id, root, ...) of each ``group`` in which several roots meet, with its ``crowd`` and most common root, ``main``."""
    same = Window.partitionBy(*group)
    mixed = rows.select(
        "*", F.count("*").over(same).alias("crowd"), F.min("root").over(same).alias("low"), F.max("root").over(same).alias("high")
    ).where("low <> high")
    counted = mixed.withColumn("kin", F.count("*").over(Window.partitionBy(*group, "root")))
    return counted.withColumn("main", F.max(F.struct("kin", "root")).over(same)["root"]).drop("low", "high", "kin")


def _pairs(rows: DataFrame, *group: str) -> DataFrame:
    """Pairs (a, b) of lines with different roots in a ``group`` whose counters allow them to be nearly equal.

    Of two such lines one is not of the main root, so lines of that root never meet each other.
    """
    a, b = (
        rows.select(*group, "by_word", "main", *(F.col(c).alias(f"{c}_{n}") for c in ("id", "own", "root", "size", "counts"))) for n in "ab"
    )
    b = b.drop("by_word", "main")
    short = F.least("size_a", "size_b")
    edits = F.when(F.col("by_word"), edits_allowed(short, WORD_CLASSES)).otherwise(edits_allowed(short, CHARACTER_CLASSES))
    alike = (F.abs(F.col("size_a") - F.col("size_b")) <= edits) & counts_allow(F.col("counts_a"), F.col("counts_b"), edits)
    met = a.where("root_a <> main").join(b, list(group)).where((F.col("root_a") != F.col("root_b")) & F.expr("own_a > 0 OR own_b > 0") & alike)
    return met.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"))


def _with_rare_units(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """``rows`` (key, id, ...) once for each ``unit`` that is among the rarest of its line under that key.

    Of two lines within ``edits`` edits, each has at most so many units that the
    other lacks.  So the rarest unit that they share is one of the ``edits + 1``
    rarest of both.  A unit that a line repeats counts as another one each time.
    """
    held = texts.join(rows.select("id").distinct(), "id", "left_semi")
    by_kind = [held.select("id", F.lit(c == "words").alias("by_word"), F.explode(c).alias("unit")) for c in ("words", "characters")]
    times = by_kind[0].unionAll(by_kind[1]).groupBy("id", "by_word", "unit").count()
    units = times.select("id", "by_word", "unit", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("time"))
    units = units.select("id", "by_word", F.xxhash64("unit", "time").alias("unit"))
    spread = rows.select("key", "id", "by_word", "size").join(units, ["id", "by_word"])
    spread = spread.withColumn("lines", F.count("*").over(Window.partitionBy("key", "unit")))
    rank = F.row_number().over(Window.partitionBy("key", "id").orderBy("lines", "unit"))
    edits = F.when(F.col("by_word"), edits_allowed(F.col("size"), WORD_CLASSES)).otherwise(edits_allowed(F.col("size"), CHARACTER_CLASSES))
    most = max(c.edits for c in WORD_CLASSES + CHARACTER_CLASSES) + 1
    rare = spread.withColumn("rank", rank).where(F.col("rank") <= most).where(F.col("rank") <= edits + 1)
    return rows.join(rare.select("key", "id", "unit"), ["key", "id"])


def line_roots(lines: DataFrame) -> DataFrame:
    """(node, root) for the hashes of ``lines`` (line, place) that are connected to a smaller one by nearly equal lines."""
    lines = lines.select(F.xxhash64("line").alias("id"), F.xxhash64("place").alias("spot"), "line")
    repeated = stored(lines.groupBy("id").agg(F.count("*").alias("n"), F.min("spot").alias("first")).where("n > 1"), "repeated-lines")
    # a line that occurs more than once is taken from one place, so that texts need not move
    distinct = lines.join(broadcast_if_small(repeated, BROADCAST_LINES), "id", "left").where("first IS NULL OR spot = first")
    distinct = stored(with_units(distinct.select("id", F.coalesce("n", F.lit(1)).alias("n"), "line")).drop("line"), "line-units")
    same = Window.partitionBy("key")
    met = word_keys(distinct).unionAll(character_keys(distinct)).select(
        "key", "id", "own", "by_word", F.min("id").over(same).alias("low"), F.max("id").over(same).alias("high"),
        F.max(F.struct("own", "id")).over(same).alias("most"),
    ).where((F.col("low") != F.col("high")) & (F.col("most.own") > 0))
    # a line may hold one stretch in several places
    met = met.groupBy("key", "id", "by_word", F.col("most.id").alias("one")).agg(F.max("own").alias("own"))
    met = stored(met, "shared-segments")
    wanted = broadcast_if_small(stored(met.select("id").distinct(), "met-ids"))
    # lines with equal ids at equal places are the same
    texts = stored(distinct.drop("n").join(wanted, "id", "left_semi").dropDuplicates(["id"]), "met-lines")

    first = met.where(F.col("id") != F.col("one")).select(F.least("id", "one").alias("a"), F.greatest("id", "one").alias("b")).distinct()
    links = stored(_verified(first, texts), "line-links")
    roots = broadcast_if_small(components(links).withColumnRenamed("node", "id"))
    rooted = met.drop("one").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    apart = stored(_apart(rooted, "key"), "lines-apart")
    kinds = texts.join(apart.select("id").distinct(), "id", "left_semi").select(
        "id", F.explode(F.array(F.struct(F.lit(True).alias("by_word"), F.col("words").alias("units")),
                                F.struct(F.lit(False).alias("by_word"), F.col("characters").alias("units")))).alias("k")
    ).select("id", "k.*").where("units IS NOT NULL")
    counts = kinds.select("id", "by_word", F.size("units").alias("size"), unit_counts(F.col("units")).alias("counts"))
    counted = stored(apart.join(counts, ["id", "by_word"]), "counted-lines")
    crowded = _apart(_with_rare_units(counted.where(F.col("crowd") > CROWD), texts).drop("crowd", "main"), "key", "unit")
    rest = _pairs(counted.where(F.col("crowd") <= CROWD), "key").unionAll(_pairs(crowded, "key", "unit")).distinct()
    return components(links.unionAll(_verified(rest, texts)))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the same rows and columns, where ``text`` has lost its repeated lines.

    Lines of ten or more words are nearly equal if few words were changed, added
    or left out: one in lines of 10 to 19 words, two up to 29, three up to 39,
    four in longer ones.
    Lines of fewer than twelve words are so if few characters were: one in lines
    of 10 to 19 characters, two in longer ones.  Still shorter lines must be
    equal.  The shorter of two lines decides.

    Of each class of equal or nearly equal lines, the first stays: that of the
    smallest doc_id (null ids last), and in it the first one.  Lines end at
    ``\\n``; blank lines always stay, and a null text stays null.  Rows that
    repeat both id and text are one document and lose the same lines.
    """
    marked = docs.select("doc_id", "text", F.xxhash64("text").alias("mark"))
    lines = marked.select("doc_id", "mark", F.posexplode(F.split("text", "\n")).alias("number", "line")).where(
        F.col("line").rlike(r"\S")
    )
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "mark", "number").alias("place")
    lines = lines.select("line", place)
    roots = line_roots(lines)
    placed = lines.select(F.xxhash64("line").alias("node"), "place")
    classed = stored(
        placed.join(broadcast_if_small(roots), "node", "left").select(F.coalesce("root", "node").alias("class"), "place"),
        "line-classes",
    )
    first = classed.groupBy("class").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    gone = (
        classed.join(first, "class").where("place <> first")
        .groupBy(F.col("place.doc_id").alias("gone_id"), F.col("place.mark").alias("gone_mark"))
        .agg(F.collect_set("place.number").alias("gone"))
    )
    gone = broadcast_if_small(stored(gone, "repeated-lines"))
    on = docs["doc_id"].eqNullSafe(gone["gone_id"]) & (F.xxhash64(docs["text"]) == gone["gone_mark"])
    kept = F.array_join(F.filter(F.split(docs["text"], "\n"), lambda _, i: ~F.array_contains(gone["gone"], i)), "\n")
    text = F.when(gone["gone"].isNull(), docs["text"]).otherwise(kept)
    return docs.join(gone, on, "left").select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines that are first of their kind."""
    return dedup_lines(documents(spark, folder).select("doc_id", "text"))
