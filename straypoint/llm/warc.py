"""WARC archives: writing pages as records, and reading them back in parallel.

Every record states its length, so records form a chain from the start of a
file.  Readers of a file's parts don't know where records start: they take
every occurrence of the version line's first letters for a candidate, and
record where its successor would have to be.  Pointer jumping from the file's
start then keeps the candidates on the chain, so the letters inside a payload
or a header are never taken for a record.

Places and lengths decide what is a record, so texts stay out of these steps.
What the caller wants of a header and payload is computed before records are
joined with their places; only records that were cut are put together again.

Defined results: a null payload is an empty one; a null id is written as an
empty record id, and such a record never revisits another; repeated rows are
written each, both as responses if their id is the least.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import broadcast_if_small, configure, materialize, scratch_path
from ..sources.tables import read_table

MAGIC = "WARC/1."
BREAK = "\r\n"
#: Equal payloads of at least so many bytes are stored once.
MIN_REVISIT_BYTES = 0
RECORD_DATE = "2026-01-01T00:00:00Z"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32: forty bits at a time make eight digits."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
               payload_column: str = "html", min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per page under ``path``.

    Of equal payloads the one with the least id is stored; the others become
    revisit records that refer to it.
    """
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    rows = pages.select(
        F.col(id_column).cast("string").alias("key"), F.col(id_column).alias("id"),
        F.coalesce(F.regexp_replace(F.col(url_column), r"[\r\n]", ""), F.lit("")).alias("url"),
        payload.alias("payload"), payload_digest(payload).alias("digest"), F.octet_length(payload).alias("size"))
    first = (rows.where((F.col("size") >= min_revisit_bytes) & F.col("id").isNotNull()).groupBy("digest")
             .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    rows = rows.join(broadcast_if_small(first), "digest", "left")
    revisit = F.coalesce((F.col("id") > F.col("first")) & (F.col("size") >= min_revisit_bytes), F.lit(False))
    header = F.concat_ws(
        BREAK, F.lit(MAGIC + "1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce("key", F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.lit(RECORD_DATE)), F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        F.concat(F.lit("X-Payload-Length: "), F.col("size").cast("string")),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("size")).cast("string")))
    record = F.concat(header, F.lit(2 * BREAK), F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    rows.select(record.alias("value")).write.option("lineSep", 2 * BREAK).text(path)


def _split_record(value: Column) -> tuple[Column, Column]:
    """Header and payload of a whole record without its first magic letters."""
    blank = F.locate(2 * BREAK, value)
    return F.substring(value, F.lit(1), blank - 1), F.substring(value, blank + 4, F.length(value) - blank - 7)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Every piece of a file from one occurrence of the magic letters to the next.

    ``blank_end`` (where the header's blank line ends, from the piece's start)
    and ``content_bytes`` are null where the piece holds no such thing.  The
    table is written, since a second scan might number its rows differently.
    """
    value = F.col("value")
    blank = F.locate(2 * BREAK, value)
    head = F.when(blank > 0, F.substring(value, F.lit(1), blank)).otherwise(value)
    content = F.regexp_extract(head, r"(?i)\r\nContent-Length: *(\d{1,18})\r", 1)
    return materialize(spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), "value",
        (F.octet_length(value) + len(MAGIC)).cast("long").alias("length"),
        # ``head`` ends with the first byte of the blank line's four.
        F.when(blank > 0, F.octet_length(head) + len(MAGIC) + 3).cast("long").alias("blank_end"),
        content.try_cast("long").alias("content_bytes")), "pieces", compression="zstd")


def _marks(pieces: DataFrame) -> DataFrame:
    """The pieces without their text, with their ``start`` in bytes from the file's beginning.

    A piece's place in its split comes from the reader's order, a split's place
    from the lengths of those before it.
    """
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = (pieces.groupBy("file", "block").agg(F.sum("length").alias("total"))
             .select("file", "block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base")))
    in_block = Window.partitionBy("file", "block").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("base") + F.coalesce(F.sum("length").over(in_block), F.lit(0)) - len(MAGIC)
    placed = (pieces.select("file", "block", "row", "length", "blank_end", "content_bytes")
              .join(bases, ["file", "block"]).withColumn("start", start))
    # What precedes a file's first magic letters is a piece without them.
    return materialize(placed.where("start >= 0").select(
        "file", "block", "row", "start", "length",
        F.when(F.col("blank_end").isNotNull(), F.struct("start", (F.col("start") + F.col("blank_end")).alias("end"))).alias("blank"),
        F.when(F.col("content_bytes").isNotNull(), F.struct("start", F.col("content_bytes").alias("bytes"))).alias("content")),
        "marks")


def _candidates(marks: DataFrame) -> DataFrame:
    """The pieces that may start a record, with the ``size`` their header says it takes.

    A header that holds the magic letters, as in a URL, goes on in the pieces
    after its first, which can lie in later splits.  So its blank line and its
    content length are the nearest ones from the piece's start on.
    """
    names = ("blank", "content")
    later = Window.partitionBy("file").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    beyond = (marks.groupBy("file", "block").agg(*[F.min(name).alias(name) for name in names])
              .select("file", "block", *[F.last(name, True).over(later).alias(f"later_{name}") for name in names]))
    onward = (Window.partitionBy("file", "block").orderBy(F.desc("start"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nearest = marks.join(beyond, ["file", "block"]).select(
        "file", "block", "start", "length",
        *[F.coalesce(F.last(name, True).over(onward), f"later_{name}").alias(name) for name in names])
    # The record ends with two line breaks after its content.
    return nearest.where(F.col("content.start") <= F.col("blank.start")).select(
        "file", "block", "start", "length",
        (F.col("blank.end") + F.col("content.bytes") + 4 - F.col("start")).alias("size"))


def on_chain(links: DataFrame) -> DataFrame:
    """The rows (file, start) that the chain of ``successor`` reaches from each file's start.

    Each pass adds what the reached ones point to, then lets every pointer
    jump over its target, so the number of passes is logarithmic.
    """
    starts = links.select("file", "start")
    reached = materialize(starts.where("start = 0"), "reached")
    jumps, n, before = links.select("file", "start", "successor"), reached.count(), 0
    while n > before:
        targets = reached.join(jumps, ["file", "start"]).select("file", F.col("successor").alias("start"))
        reached = materialize(reached.union(targets.join(starts, ["file", "start"], "left_semi")).distinct(), "reached")
        n, before = reached.count(), n
        onward = jumps.select("file", F.col("start").alias("successor"), F.col("successor").alias("beyond"))
        jumps = materialize(jumps.join(onward, ["file", "successor"])
                            .select("file", "start", F.col("beyond").alias("successor")), "jumps")
    return reached


def _records(candidates: DataFrame) -> DataFrame:
    """(file, start, size) of the candidates that are records.

    Candidates that each end where the next begins form a run, which is
    reached or not as a whole, so only runs take part in pointer jumping.
    """
    links = materialize(candidates.select(
        "file", "block", "start", "size", (F.col("start") + F.col("size")).alias("successor"),
        (F.col("size") == F.col("length")).alias("whole")), "candidates")
    entered = (links.where("not whole").select("file", F.col("successor").alias("start"))
               .distinct().withColumn("entered", F.lit(True)))
    in_block = Window.partitionBy("file", "block").orderBy("start")
    follows = F.coalesce(F.lag("successor").over(in_block) == F.col("start"), F.lit(False))
    opens = (~(follows & F.lag("whole").over(in_block)) | F.col("entered").isNotNull()).cast("int")
    runs = materialize(links.join(entered, ["file", "start"], "left").withColumn("opens", opens)
                       .withColumn("run", F.sum("opens").over(in_block)), "runs")
    ends = runs.groupBy("file", "block", "run").agg(
        F.min("start").alias("start"), F.max_by("successor", "start").alias("successor"))
    reached = on_chain(ends.select("file", "start", "successor"))
    chosen = ends.join(reached, ["file", "start"]).select("file", "block", "run")
    return runs.join(chosen, ["file", "block", "run"]).select("file", "start", "size")


def _with_record(marks: DataFrame, records: DataFrame) -> DataFrame:
    """``file``, ``row``, ``start`` and ``length`` of the pieces that belong to a record, with its
    ``record`` start and ``size``: the last one that starts at or before the piece."""
    known = marks.select("file", "block", "row", "start", "length").join(records, ["file", "start"], "left").withColumn(
        "own", F.when(F.col("size").isNotNull(), F.struct(F.col("start").alias("record"), "size")))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (known.groupBy("file", "block").agg(F.max("own").alias("own"))
               .select("file", "block", F.last("own", True).over(earlier).alias("carried")))
    so_far = (Window.partitionBy("file", "block").orderBy("start")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    owner = F.coalesce(F.last("own", True).over(so_far), "carried").alias("owner")
    return (known.join(carried, ["file", "block"]).select("file", "row", "start", "length", owner)
            .select("file", "row", "start", "length", "owner.*").where("start < record + size"))


def read_records(spark: SparkSession, path: str,
                 columns: Callable[[Column, Column], Sequence[Column]]) -> DataFrame:
    """One row per record of all files under ``path``: ``file``, ``start`` and
    ``columns(header, payload)``, of which nothing else is kept."""
    pieces = _pieces(spark, path)
    marks = _marks(pieces)
    owned = materialize(_with_record(marks, materialize(_records(_candidates(marks)), "records")), "owned")
    whole = owned.where("size = length and start = record").select("row", "file", "start")
    complete = F.col("blank_end") + F.col("content_bytes") + 4 == F.col("length")
    made = pieces.where(complete).select("row", F.struct(*columns(*_split_record(F.col("value")))).alias("made"))
    # Records that hold the magic letters were cut there.
    cut = owned.where("size != length or start != record").select("row", "file", "record", "start")
    parts = (pieces.select("row", "value").join(broadcast_if_small(cut), "row").groupBy("file", "record")
             .agg(F.array_sort(F.collect_list(F.struct("start", "value"))).alias("parts"))
             .select("file", "record", F.array_join(F.transform("parts", lambda p: p["value"]), MAGIC).alias("value")))
    joined = parts.select("file", F.col("record").alias("start"),
                          F.struct(*columns(*_split_record(F.col("value")))).alias("made"))
    return whole.join(made, "row").select("file", "start", "made").union(joined).select("file", "start", "made.*")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all files under ``path``: ``file``, ``start``, ``header`` and ``payload``."""
    return read_records(spark, path, lambda header, payload: [header.alias("header"), payload.alias("payload")])


def header_field(header: Column, name: str) -> Column:
    """A header field's value, or null."""
    value = F.regexp_extract(header, rf"(?i)\r\n{name}: *([^\r\n]*)", 1)
    return F.when(value != "", value)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to archives, as the records read back from there."""
    configure(spark)
    path = scratch_path(spark, "warc")
    write_warc(read_table(spark, tables_dir, "pages"), path)

    def columns(header: Column, payload: Column) -> list[Column]:
        def page(name: str) -> Column:
            return F.regexp_extract(header_field(header, name), r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

        # A revisit holds no payload, so its header speaks for it.
        kind = header_field(header, "WARC-Type")
        stored = kind == "response"
        size, digest = header_field(header, "X-Payload-Length"), header_field(header, "WARC-Payload-Digest")
        return [page("WARC-Record-ID").alias("page_id"),
                F.when(stored, F.octet_length(payload)).otherwise(size.cast("long")).cast("long").alias("payload_bytes"),
                F.when(stored, payload_digest(payload)).otherwise(F.substring_index(digest, ":", -1)).alias("payload_digest"),
                kind.alias("record_type"), page("WARC-Refers-To").alias("refers_to")]

    return read_records(spark, path, columns).drop("file", "start")
