"""Fingerprints of texts as Merkle trees over their paragraphs and sections.

A paragraph is a line, cut after every eight words when it is longer, so that an edit
touches one leaf and not the whole of a long line. A section ends with a paragraph whose
digest starts with a zero, about every sixteenth, so that an inserted line changes its own
section and leaves those after it as they were. A section's digest is made from those of its paragraphs and the root from
those of the sections. The fingerprint lists root, sections and paragraphs: equal
roots mean equal texts, and where roots differ, differing sections and paragraphs
tell where.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulgur.llm.tables import read, whole_text

#: A leaf: up to eight words of a line with the white space around them, or the rest of a line.
LEAF = r"[ \t]*+(?:[^ \t\n]++[ \t]*+){1,8}+\n?+|[ \t]*+\n|[ \t]++"
#: What the digest of a section's last paragraph starts with.
SECTION_END = "0"
#: Hexadecimal digits that a fingerprint keeps of the digests of paragraphs and sections.
LEAF_DIGITS, SECTION_DIGITS = 8, 16
#: Rows in each range of doc_id, about, until there are RANGES; then the ranges grow.
RANGE_ROWS, RANGES = 2_000, 1_000


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column) -> Column:
    """Root, section digests and paragraph digests of a text, as ``root:sections:paragraphs``.

    Equal texts have equal fingerprints. Null gives null; an empty text has no paragraph.
    """
    leaves = F.transform(F.regexp_extract_all(text, F.lit(LEAF), F.lit(0)), F.md5)
    return _once(leaves, _listed)


def _sections(leaves: Column) -> Column:
    """First (``at``, from 1) and number of paragraphs (``n``) of each section, from the digests of all paragraphs."""
    numbers = F.when(F.size(leaves) > 0, F.sequence(F.lit(1), F.size(leaves))).otherwise(F.array().cast("array<int>"))
    ends = F.filter(numbers, lambda k: F.get(leaves, k - 1).startswith(SECTION_END) | (k == F.size(leaves)))

    def spans(x: Column) -> Column:
        before = lambda i: F.coalesce(F.get(x, i - 1), F.lit(0))
        return F.transform(x, lambda end, i: F.struct((before(i) + 1).alias("at"), (end - before(i)).alias("n")))

    return _once(ends, spans)


def _listed(leaves: Column) -> Column:
    sections = F.transform(_sections(leaves), lambda x: F.md5(F.array_join(F.slice(leaves, x.at, x.n), "")))
    short = lambda digests, n: F.array_join(F.transform(digests, lambda x: F.substring(x, 1, n)), "")
    return _once(sections, lambda s: F.concat_ws(
        ":", F.sha2(F.array_join(s, ""), 256), short(s, SECTION_DIGITS), short(leaves, LEAF_DIGITS)))


def _digests(print_: Column, part: int, digits: int) -> Column:
    return F.regexp_extract_all(F.split_part(print_, F.lit(":"), F.lit(part)), F.lit(f".{{{digits}}}"), F.lit(0))


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: paragraphs in common, as a share of those of the longer text.

    Equal roots give 1, without a look at the paragraphs. Paragraphs that a text repeats count once.
    """
    a, b = (F.array_distinct(_digests(x, 3, LEAF_DIGITS)) for x in (left, right))
    share = _once(F.struct(a.alias("a"), b.alias("b")), lambda x: F.when(
        F.size(x.a) + F.size(x.b) == 0, 0.0).otherwise(F.size(F.array_intersect(x.a, x.b)) / F.greatest(F.size(x.a), F.size(x.b))))
    return F.when(F.split_part(left, F.lit(":"), F.lit(1)) == F.split_part(right, F.lit(":"), F.lit(1)), F.lit(1.0)).otherwise(share)


def edited_paragraphs(left: Column, right: Column) -> Column:
    """Numbers, from 0, of the paragraphs of ``left`` that are new or changed against ``right``.

    Only sections that the other text lacks are looked into, wherever they stand. A line
    inserted into ``left`` is one paragraph here; one that ``left`` has lost shows when the
    two change places. Paragraphs that only moved aren't listed. Equal roots give an empty array.
    """

    def differing(x: Column) -> Column:
        spans = F.arrays_zip(_sections(x.leaves).alias("span"), x.ours.alias("digest"))
        new = F.array_except(x.ours, x.theirs)
        numbers = F.flatten(F.transform(F.filter(spans, lambda y: F.array_contains(new, y.digest)),
                                        lambda y: F.sequence(y.span.at - 1, y.span.at + y.span.n - 2)))
        return _once(F.struct(F.array_except(x.leaves, x.others).alias("new"), numbers.alias("numbers")), lambda y: F.filter(
            y.numbers, lambda k: F.array_contains(y.new, F.get(x.leaves, k))))

    parts = zip(("ours", "theirs", "leaves", "others"), ((left, 2), (right, 2), (left, 3), (right, 3)))
    return _once(F.struct(*(_digests(x, part, LEAF_DIGITS if part == 3 else SECTION_DIGITS).alias(name) for name, (x, part) in parts)),
                 differing)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``next``, a struct of ``columns`` of the row with the next larger doc_id; the last row gets the first.

    Rows are dealt to windows by ranges of doc_id, and one short row for each range links
    them. Rows without a doc_id get null.
    """
    known, value = docs.filter("doc_id is not null"), F.struct(*columns)
    count = min(known.count() // RANGE_ROWS + 1, RANGES)
    if count > 1:
        cuts = sorted(set(known.stat.approxQuantile("doc_id", [k / count for k in range(1, count)], 0.1 / count)))
    else:
        cuts = []
    bounds = F.array(*(F.lit(int(x)) for x in cuts)) if cuts else F.array().cast("array<bigint>")
    known = known.withColumn("range", F.size(F.filter(bounds, lambda x: x < F.col("doc_id"))))
    order = Window.partitionBy("range").orderBy("doc_id")
    inside = known.withColumn("next", F.lead(value).over(order))
    firsts = known.groupBy("range").agg(F.min_by(value, "doc_id").alias("first"))  # as many rows as ranges
    ring = Window.partitionBy(F.lit(0)).orderBy("range")
    after = firsts.select("range", F.coalesce(F.lead("first").over(ring), F.first("first").over(ring)).alias("after"))
    linked = inside.join(F.broadcast(after), "range").withColumn("next", F.coalesce("next", "after")).drop("range", "after")
    return linked.unionByName(docs.filter("doc_id is null"), allowMissingColumns=True)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited forms, and how alike they are.

    In the edited form, the last quarter of a text is replaced by as many characters from
    the start of the text with the next larger doc_id. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next and
    edited_at, the numbers of the paragraphs that the edited form no longer has. Null texts count as empty.
    Rows without a doc_id have no next text: theirs counts as empty. Rows that repeat a
    doc_id follow each other in any order. An empty table gives no rows, and only doc_id
    and text are read.
    """
    rows = docs.select("doc_id", whole_text().alias("text")).withColumn("print", fingerprint(F.col("text")))
    rows = with_next(rows, ["text", "print"]).withColumn("n_chars", F.length("text").cast("long"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - quarter),
                      F.substring(F.coalesce("next.text", F.lit("")), F.lit(1), quarter))
    rows = rows.select("doc_id", "n_chars", "print", F.col("next.print").alias("next_print"), edited.alias("edited")).select(
        "*", fingerprint(F.col("edited")).alias("edited_print"))
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.col("print").alias("fingerprint"),
                       F.col("edited_print").alias("edited_fingerprint"), likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                       F.coalesce(likeness(F.col("print"), F.col("next_print")), F.lit(0.0)).alias("near_next"),
                       edited_paragraphs(F.col("print"), F.col("edited_print")).alias("edited_at"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited form and with the next document."""
    return compare_with_edits(read(spark, folder, "documents"))
