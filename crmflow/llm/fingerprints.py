"""Fingerprints of documents from which the paragraphs that differ can be read back.

A fingerprint is an invertible Bloom lookup sketch of a text's distinct
paragraph digests: each digest is added to one cell in each of three rows, and a
cell keeps how many it holds, their XOR and the XOR of their checksums. The
sketch of one version less that of another holds only the digests that differ.
A cell with one digest left gives it away; taking it out of its other cells
frees further ones. Texts with many paragraphs get sketches in several parts,
split by digest. A part that can't be read back is tried again with four times
the cells. Everything here is a column expression.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS, ROW_CELLS = 3, 64
POSITION_BITS = 6            # of a digest, for its cell in each row; the bits above choose its part
PART_DIGESTS = 8
ROUNDS = 6
SHORT_ROW_CELLS = 8          # in the fingerprint itself
CELLS = "array<struct<place:bigint,n:int,digests:bigint,checks:bigint>>"
FOUND = "array<struct<digest:bigint,side:int>>"
GROUPS = "array<struct<a:array<bigint>,b:array<bigint>>>"
PARAGRAPH_END = r"[.!?]\s+|\n+"


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's paragraphs, here sentences and lines; none for NULL or blank texts."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: F.length(p) > 0)
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.aggregate(F.array().cast("array<int>"), value, lambda v, _: v, use)


def _cell(place: Column, n: Column, digests: Column, checks: Column) -> Column:
    return F.struct(place.alias("place"), n.alias("n"), digests.alias("digests"), checks.alias("checks"))


def _entries(signed: Column, row_cells: int = ROW_CELLS) -> Column:
    """The three cells that each signed digest goes to, holding nothing else."""
    place = lambda d, row: F.shiftright(d, row * POSITION_BITS).bitwiseAND(row_cells - 1) + row * row_cells
    return F.flatten(F.transform(signed, lambda d: F.array(*[
        _cell(place(d["digest"], row), d["side"], d["digest"], F.xxhash64(d["digest"])) for row in range(ROWS)])))


def _add_up(cells: Column) -> Column:
    """Cells with the same place made one; empty ones are left out."""
    same = lambda x, y: _cell(x["place"], x["n"] + y["n"], x["digests"].bitwiseXOR(y["digests"]), x["checks"].bitwiseXOR(y["checks"]))
    nowhere = _cell(F.lit(-1).cast("long"), F.lit(0), F.lit(0).cast("long"), F.lit(0).cast("long"))
    start = F.struct(F.array().cast(CELLS).alias("done"), nowhere.alias("last"))
    used = lambda c: F.when((c["n"] != 0) | (c["digests"] != 0), F.array(c)).otherwise(F.array().cast(CELLS))
    walked = F.aggregate(F.sort_array(cells), start, lambda s, c: F.when(
        s["last"]["place"] == c["place"], F.struct(s["done"].alias("done"), same(s["last"], c).alias("last"))).otherwise(
        F.struct(F.concat(s["done"], used(s["last"])).alias("done"), c.alias("last"))), lambda s: F.concat(s["done"], used(s["last"])))
    return walked


def signed(digests: Column, side: int) -> Column:
    return F.transform(digests, lambda d: F.struct(d.alias("digest"), F.lit(side).alias("side")))


def sketch(digests: Column, row_cells: int = ROW_CELLS) -> Column:
    """The cells in use: place, n, and the XOR of the digests in it and of their checksums."""
    return _add_up(_entries(signed(digests, 1), row_cells))


def subtracted(a: Column, b: Column) -> Column:
    """The sketch of ``a`` less that of ``b``: digests only in ``b`` count as -1, shared ones cancel out.

    Sketches are sums, so the cells of both are added up in one go.
    """
    return _add_up(F.concat(_entries(signed(a, 1)), _entries(signed(b, -1))))


def _peel(state: Column, _round: Column) -> Column:
    """Read the digests of all cells that hold just one, and take them out of the sketch."""
    alone = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["checks"] == F.xxhash64(c["digests"])))
    found = F.array_distinct(F.transform(alone, lambda c: F.struct(c["digests"].alias("digest"), c["n"].alias("side"))))
    gone = lambda new: F.transform(new, lambda d: F.struct(d["digest"].alias("digest"), (-d["side"]).alias("side")))
    return F.when(F.size(state["cells"]) == 0, state).otherwise(_let(found, lambda new: F.struct(
        _add_up(F.concat(state["cells"], _entries(gone(new)))).alias("cells"), F.concat(state["found"], new).alias("found"))))


def _split(groups: Column, level: Column) -> Column:
    """Each pair of digest groups in four, by two bits for each level."""
    shift = (2 * level + ROWS * POSITION_BITS).cast("int")
    chosen = lambda digests, part: F.filter(
        digests, lambda d: F.call_function("shiftright", d, shift).bitwiseAND(3) == part)
    return F.flatten(F.transform(groups, lambda g: F.transform(F.array(*map(F.lit, range(4))), lambda part: F.struct(
        chosen(g["a"], part).alias("a"), chosen(g["b"], part).alias("b")))))


def _read_back(group: Column) -> Column:
    """What the sketches of two digest groups tell: the digests found, and the groups again if some are missing."""
    start = F.struct(subtracted(group["a"], group["b"]).alias("cells"), F.array().cast(FOUND).alias("found"))
    peeled = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, _peel)
    return _let(peeled, lambda s: F.when(F.size(s["cells"]) == 0, F.struct(F.array().cast(GROUPS).alias("open"), s["found"].alias("found")))
                .otherwise(F.struct(F.array(group).alias("open"), F.array().cast(FOUND).alias("found"))))


def _attempt(state: Column, level: Column) -> Column:
    """Read back all open groups; those that fail are open again, in four parts with a sketch for each."""
    tried = F.transform(state["open"], _read_back)
    return F.when(F.size(state["open"]) == 0, state).otherwise(_let(tried, lambda t: F.struct(
        _split(F.flatten(t["open"]), level).alias("open"), F.concat(state["found"], F.flatten(t["found"])).alias("found"))))


def with_difference(versions: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """``versions`` with the digests that only one of the array columns ``a`` and ``b`` holds, as ``name``.

    Each entry has the digest and its side: 1 for ``a``, -1 for ``b``. They are read
    from the difference of sketches whose first size fits ``a``. Growing sketches
    use up all bits of the digests, so in the end no two share all their cells.
    """
    whole = F.array(F.struct(F.col(a).alias("a"), F.col(b).alias("b")))
    levels = F.ceil(F.log2(F.greatest(F.size(a) / PART_DIGESTS, F.lit(1.0))) / 2).cast("int")
    sized = versions.withColumn("_open", F.when(levels == 0, whole).otherwise(
        F.aggregate(F.sequence(F.lit(0), F.greatest(levels, F.lit(1)) - 1), whole, _split))).withColumn("_level", levels)
    start = F.struct(F.col("_open").alias("open"), F.array().cast(FOUND).alias("found"))
    last = (64 - ROWS * POSITION_BITS) // 2
    return sized.withColumn(name, F.aggregate(F.sequence("_level", F.lit(last)), start, _attempt)["found"]).drop("_open", "_level")


def likeness(a: Column, b: Column, difference: Column) -> Column:
    """Shared digests as a part of all distinct ones, from 0 to 1; 1 if there are none."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise((both - F.size(difference)) / (both + F.size(difference)))


def fingerprint(text: Column, digests: Column) -> Column:
    """A text's sketch in 24 cells as text, after a hash of the whole text: equal for equal texts only.

    Each cell is its place, count and the XOR of its digests, in hexadecimal.
    """
    cells = F.transform(_let(digests, lambda d: sketch(d, SHORT_ROW_CELLS)),
                        lambda c: F.concat_ws(".", F.hex(c["place"]), F.hex(c["n"].cast("long")), F.hex(c["digests"])))
    return F.concat_ws(":", F.hex(F.xxhash64(F.coalesce(text, F.lit("")))), F.array_join(cells, ","))


def compare_versions(versions: DataFrame, text: str, others: list[str]) -> DataFrame:
    """``versions`` with ``<text>_fingerprint``, and for each other column its fingerprint and ``<other>_likeness``.

    The columns hold texts; NULL counts as empty. Names that exist already are replaced.
    """
    names = [text, *others]
    out = versions.select("*", *[paragraph_digests(F.col(c)).alias(f"_digests_{i}") for i, c in enumerate(names)])
    for i, c in enumerate(names):
        out = out.withColumn(f"{c}_fingerprint", fingerprint(F.col(c), F.col(f"_digests_{i}")))
        if i:
            out = with_difference(out, "_digests_0", f"_digests_{i}", "_difference").withColumn(
                f"{c}_likeness", likeness(F.col("_digests_0"), F.col(f"_digests_{i}"), F.col("_difference")))
    return out.drop("_difference", *[f"_digests_{i}" for i in range(len(names))])
