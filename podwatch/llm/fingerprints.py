"""Document fingerprints: homomorphic hashes of the multiset of a text's paragraphs.

Every paragraph is hashed to a wide vector of bits. A text's fingerprint is the
sum of the vectors of its paragraphs, each lane modulo a power of two, behind the
number of paragraphs. So the order of paragraphs plays no part, equal texts have
equal fingerprints, and a paragraph is inserted or deleted by adding or
subtracting the fingerprint of that paragraph alone.

The sums also tell how alike two texts are. With its bits read as plus and minus
one, a paragraph's vector is unrelated to that of any other, so the inner product
of two fingerprints counts the paragraphs that the texts share. Long paragraphs
are cut behind punctuation: an edit then costs a clause and leaves the
rest of its paragraph alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BREAKS = r"[\r\n]+|(?<=[.!?,;:])[ \t]+"
HASHES = 2                 # of 64 bits each: one bit for each of the 128 lanes
LANE_BITS = 16
COUNT_DIGITS, LANE_DIGITS = 8, LANE_BITS // 4
LANE_STARTS = range(COUNT_DIGITS + 1, COUNT_DIGITS + 64 * HASHES * LANE_DIGITS, LANE_DIGITS)


def pieces(text: Column) -> Column:
    """Paragraphs of a text, cut behind punctuation. Blank pieces are left out."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BREAKS), lambda p: F.trim(p) != "")


def _digits(value: Column, n: int) -> Column:
    """The value modulo 16^n in n hex digits."""
    return F.lpad(F.hex(value.bitwiseAND((1 << 4 * n) - 1)), n, "0")


def _piece_sums(piece: str) -> list[Column]:
    """Aggregates over pieces: their number, then two lanes in each sum, 32 bits apart."""
    hashes = [F.when(F.col(piece).isNotNull(), F.xxhash64(F.lit(i), F.col(piece))) for i in range(HASHES)]
    pair = F.lit((1 << 32) + 1)
    sums = [F.sum(F.shiftrightunsigned(h, j).bitwiseAND(pair)).alias(f"__sum_{i}_{j}")
            for i, h in enumerate(hashes) for j in range(32)]
    return [F.count(piece).alias("__pieces"), *sums]


def _joined_sums() -> Column:
    """The fingerprint as hex digits: the number of pieces modulo 2^32, then all lanes modulo 2^16."""
    sums = [F.coalesce(F.col(f"__sum_{i}_{j}"), F.lit(0)) for i in range(HASHES) for j in range(32)]
    lanes = [_digits(part, LANE_DIGITS) for s in sums for part in (s, F.shiftrightunsigned(s, 32))]
    return F.lower(F.concat(_digits(F.col("__pieces"), COUNT_DIGITS), *lanes))


def _lanes(fingerprint: Column) -> Column:
    """Lanes with every bit read as plus or minus one."""
    count = F.conv(F.substring(fingerprint, 1, COUNT_DIGITS), 16, 10).cast("long")
    half = 1 << LANE_BITS - 1

    def lane(i: Column) -> Column:
        ones = F.conv(F.substr(fingerprint, i, F.lit(LANE_DIGITS)), 16, 10).cast("long")
        return (F.pmod(2 * ones - count + half, F.lit(2 * half)) - half).cast("double")

    return F.transform(F.array(*[F.lit(i) for i in LANE_STARTS]), lane)


def _product(x: Column, y: Column) -> Column:
    return F.aggregate(F.zip_with(x, y, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)


def likeness(x: Column, y: Column) -> Column:
    """How alike two texts are by their fingerprints, from 0 (nothing shared) to 1 (equal).

    It estimates 2 * shared / (pieces of x + pieces of y), with a standard error of
    at most 0.09. Texts without pieces are like each other and unlike all others.
    """
    a, b = _lanes(x), _lanes(y)
    near = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.try_divide(2 * _product(a, b), _product(a, a) + _product(b, b))))
    return F.when(x == y, F.lit(1.0)).otherwise(F.coalesce(near, F.lit(0.0)))


def joined(x: Column, y: Column) -> Column:
    """Fingerprint of a text that holds the paragraphs of both: those of ``y`` are inserted."""
    return _by_lane(x, y, lambda a, b: a + b)


def without(x: Column, y: Column) -> Column:
    """Fingerprint of a text after the paragraphs of ``y`` are deleted from it."""
    return _by_lane(x, y, lambda a, b: a - b)


def _by_lane(x: Column, y: Column, combine: Callable[[Column, Column], Column]) -> Column:
    def digits(start: Column, size: int) -> Column:
        a, b = (F.conv(F.substr(f, start, F.lit(size)), 16, 10).cast("long") for f in (x, y))
        return _digits(combine(a, b), size)

    lanes = F.transform(F.array(*[F.lit(i) for i in LANE_STARTS]), lambda i: digits(i, LANE_DIGITS))
    return F.lower(F.concat(digits(F.lit(1), COUNT_DIGITS), F.array_join(lanes, "")))


def add_fingerprints(rows: DataFrame, texts: dict[str, str], keep: list[str]) -> DataFrame:
    """Fingerprint text columns: ``texts`` names the new column for each column to read.

    Returns the columns in ``keep`` and the new ones. Rows that are equal in ``keep``
    are taken as parts of one text and give one row. Null counts as empty text; the
    fingerprint of a text without paragraphs is all zeros. Texts are read whole,
    whatever their length, and no rows give no rows.
    """
    def parts(which: int, column: str) -> Column:
        """The pieces of one column, behind an empty entry that stands for the text itself."""
        own = F.array(F.struct(F.lit(which).alias("which"), F.lit(None).cast("string").alias("piece")))
        return F.concat(own, F.transform(pieces(F.col(column)), lambda p: F.struct(F.lit(which).alias("which"), p.alias("piece"))))

    every = F.explode(F.concat(*[parts(i, t) for i, t in enumerate(texts)])).alias("__part")
    loose = rows.select(*keep, every).select(*keep, F.col("__part.which").alias("__which"), F.col("__part.piece").alias("__piece"))
    prints = (loose.groupBy(*keep, "__which").agg(*_piece_sums("__piece"))
              .select(*keep, "__which", _joined_sums().alias("__print")))
    return prints.groupBy(*keep).agg(*[F.max(F.when(F.col("__which") == i, F.col("__print"))).alias(made)
                                       for i, made in enumerate(texts.values())])
