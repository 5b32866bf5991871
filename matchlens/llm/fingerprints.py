"""Homomorphic fingerprints of documents as multisets of paragraphs.

Each paragraph is hashed to a wide vector and the vectors are summed modulo
2^32. So the order of paragraphs does not matter, and one can be added to or
taken from a fingerprint without its document.

The first lanes take every paragraph; they tell equal from different. The
others are cells in three resolutions: a cell takes the paragraphs whose hash
falls into it, of all, of one in 16, or of one in 256. The share of equal
cells tells how many paragraphs two documents do not share.

All of it is SQL functions, run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHOLE, CELLS, THINNING, LEVELS = 8, 64, 16, 3
LANES = 1 + WHOLE + CELLS * LEVELS
MASK = 2**32 - 1
# Paragraphs end at line feeds. Long ones count as the sentences they are made
# of, so that a small edit leaves most of a document as it was.
BREAKS = r"\n+|(?<=[.!?])[ \t]+"
DOCS_PER_RANGE, MOST_RANGES = 2000, 4096


def _sum(items: Column, value) -> Column:
    return F.aggregate(items, F.lit(0).cast("bigint"), lambda total, x: total + value(x))


def fingerprint(text: Column) -> Column:
    """array<bigint> of LANES numbers below 2^32: the number of paragraphs, the sums of all, the cells."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), BREAKS, -1), lambda p: p != "")
    # Each hash gives two lanes; the last one also the cell and the level.
    hashes = F.transform(parts, lambda p: F.array(*[F.xxhash64(p, F.lit(k)) for k in range(WHOLE // 2 + 1)]))

    def lane(k: int, hashes: Column) -> Column:
        return _sum(hashes, lambda h: F.shiftrightunsigned(h[k // 2], 32 * (k % 2)).bitwiseAND(F.lit(MASK)))

    def cells(level: int, hashes: Column) -> Column:
        some = F.filter(hashes, lambda h: F.pmod(F.shiftright(h[WHOLE // 2], 8), F.lit(THINNING**level)) == 0) if level else hashes
        return F.transform(F.sequence(F.lit(0), F.lit(CELLS - 1)), lambda cell: _sum(
            F.filter(some, lambda h: F.pmod(h[WHOLE // 2], F.lit(CELLS)) == cell), lambda h: h[0].bitwiseAND(F.lit(MASK))))

    def lanes(hashes: Column) -> Column:
        every = F.concat(F.array(F.size(hashes).cast("bigint"), *[lane(k, hashes) for k in range(WHOLE)]), *[cells(n, hashes) for n in range(LEVELS)])
        return F.transform(every, lambda x: x.bitwiseAND(F.lit(MASK)))

    # The hashes are bound once, so that they are not worked out again for each lane.
    return F.transform(F.array(hashes), lanes)[0]


def added(a: Column, b: Column) -> Column:
    """Fingerprint of the paragraphs of both."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(MASK)))


def taken(a: Column, b: Column) -> Column:
    """Fingerprint of a without the paragraphs of b."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(F.lit(MASK)))


def unlike(a: Column, b: Column) -> Column:
    """Estimated number of different paragraphs that the two hold unequally often."""
    found = (a[0] + b[0]).cast("double")
    for level in reversed(range(LEVELS)):
        start = 1 + WHOLE + level * CELLS
        equal = F.aggregate(F.zip_with(F.slice(a, start + 1, CELLS), F.slice(b, start + 1, CELLS), lambda x, y: (x == y).cast("int")),
                            F.lit(0), lambda n, x: n + x)
        # Each paragraph misses a cell with chance 1 - 1/CELLS. Where few cells are equal, the next thinner level tells more.
        estimate = F.lit(-float(CELLS * THINNING**level)) * F.log(equal / F.lit(float(CELLS)))
        found = F.when(equal >= CELLS // 8, estimate).otherwise(found)
    return found


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common paragraphs (of those in either), 0 to 1; 1 for equal fingerprints.

    The size of each text is estimated from its cells too, as a paragraph that
    a text repeats changes one cell only.
    """
    nothing = F.array_repeat(F.lit(0).cast("bigint"), LANES)
    total, apart = unlike(a, nothing) + unlike(b, nothing), unlike(a, b)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), (total - apart) / F.greatest(total + apart, F.lit(1.0)))))


def as_text(lanes: Column) -> Column:
    """Eight hexadecimal digits for each lane."""
    return F.lower(F.array_join(F.transform(lanes, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def with_next(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(row, following): each row with the one after it by descending id; the first follows the last.

    Rows with the same id are in order of text; those without id come last.
    Rows are dealt out once, by ranges of id. The top of each range is also
    sent to the range above, as the row that follows its last.
    """
    n = docs.count()
    steps = min(MOST_RANGES, max(1, n // DOCS_PER_RANGE))
    shares = [(i + 1) / steps for i in range(steps)]
    found = docs.agg(F.percentile_approx(id_col, shares, 100 * steps).alias("tops"), F.max(id_col).alias("most")).first()
    tops = sorted({*(found.tops or [])[:-1], found.most} - {None})
    bounds = F.array(*map(F.lit, tops)) if tops else F.array().cast("array<bigint>")
    own = F.size(F.filter(bounds, lambda top: top < F.col(id_col)))
    is_top = F.array_contains(bounds, F.coalesce(F.col(id_col), F.lit(None if not tops else tops[0] - 1)))
    above = F.pmod(own + 1, F.lit(max(1, len(tops))))
    # Without any id there is one range, and its first row follows its last.
    places = F.when(is_top, F.array(F.struct(own.alias("range"), F.lit(0).alias("guest")), F.struct(above.alias("range"), F.lit(1).alias("guest")))).otherwise(
        F.array(F.struct(own.alias("range"), F.lit(0).alias("guest"))))
    rows = docs.select(F.struct("*").alias("row"), F.explode(places).alias("at"))
    order = Window.partitionBy("at.range").orderBy("at.guest", F.col(f"row.{id_col}").desc_nulls_last(), "row.text")
    return rows.select("row", "at.guest", F.lead("row").over(order).alias("following")).where("guest = 0").drop("guest")


def fingerprint_report(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: its fingerprint and that of an edited text, whose last third comes from the next document.

    near_edited and near_next are the likeness of its fingerprint to those of
    the edited text and of the next document. A null text is empty.
    """
    known = docs.select(id_col, F.coalesce("text", F.lit("")).alias("text")).withColumn("lanes", fingerprint(F.col("text")))
    text, n = F.col("row.text"), F.char_length("row.text")
    third = F.floor(n / 3).cast("int")
    edited = with_next(known, id_col).select(
        F.col(f"row.{id_col}").alias(id_col), n.cast("bigint").alias("n_chars"), F.col("row.lanes").alias("lanes"), F.col("following.lanes").alias("next_lanes"),
        F.concat(F.substring(text, F.lit(1), n - third), F.substring("following.text", F.lit(1), third)).alias("edited"))
    done = edited.withColumn("edited_lanes", fingerprint(F.col("edited")))
    return done.select(id_col, "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       as_text(F.col("lanes")).alias("fingerprint"), as_text(F.col("edited_lanes")).alias("edited_fingerprint"),
                       likeness(F.col("lanes"), F.col("edited_lanes")).alias("near_edited"), likeness(F.col("lanes"), F.col("next_lanes")).alias("near_next"))
