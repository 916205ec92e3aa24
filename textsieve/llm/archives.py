"""Web archives (WARC): writing with duplicate payloads as revisits, and verified reading.

The reader cuts archives at every ``WARC/1.1`` line, so large files are read in
parallel. Each piece is a candidate record that names the offset of its
successor. Only candidates that a chain of successors reaches from the start
of their file are records; a ``WARC/1.1`` line inside a payload is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsieve.llm.tables import written
from textsieve.session import cut_lineage, run_dir

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"


def base32_sha1(data: Column) -> Column:
    """SHA-1 of a string or binary column as 32 upper-case base32 characters."""
    digits = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.lpad(
        F.conv(F.substring(F.sha1(data.cast("binary")), 5 * i + 1, F.lit(5)), 16, 32), 4, "0"))
    return F.translate(F.array_join(digits, ""), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, page_id: str = "page_id", url: str = "url",
                   html: str = "html", smallest_revisit: int = 0, compression: str = "gzip") -> str:
    """Write one record for each row of ``pages``; returns the new folder.

    Of equal payloads of at least ``smallest_revisit`` bytes, the one with the
    smallest id becomes a response and the others refer to it. Null payloads
    are empty. A repeated row gives a repeated record. Rows without an id are
    responses, since nothing could refer to them. Each task writes archives of
    its own.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.coalesce(url, F.lit("")).alias("url"),
                        F.coalesce(html, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html")))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first"))
    rows = rows.join(first, "digest").withColumn("size", F.octet_length("html"))
    again = F.coalesce((F.col("page_id") != F.col("first")) & (F.col("size") >= smallest_revisit),
                       F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                          "Content-Length: "), F.col("size"), F.lit(END))
    block = F.when(again, http).otherwise(F.concat(http, "html"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    named = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    head = F.concat(
        F.lit(MAGIC), field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        field("WARC-Record-ID", named(F.col("page_id"))),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", " ")),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(again, F.concat(
            field("WARC-Refers-To", named(F.col("first"))),
            field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/"
                                        "identical-payload-digest")))).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        F.lit("Content-Length: "), F.octet_length(block))
    folder = f"{run_dir(pages.sparkSession, 'archives')}/warc"
    # The writer ends every record with the last line feed.
    (rows.select(F.concat(head, F.lit(END), block, F.lit(END[:-1])).alias("value"))
     .write.option("lineSep", "\n").option("compression", compression).text(folder))
    return folder


def _header(name: str) -> Column:
    return F.regexp_extract("head", rf"(?im)^{name}: *([^\r\n]*)", 1)


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """Pieces between magic lines: headers, block, own and declared size."""
    pieces = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("nth"), "value")
    return (pieces.withColumn("head", F.substring_index("value", END, 1))
            .withColumn("size", F.octet_length("value").cast("long"))
            .withColumn("declared", F.octet_length("head") + 2 * len(END)
                        + F.expr("try_cast(regexp_extract(head, '(?im)^Content-Length: *([0-9]+)', 1)"
                                 " as long)")))


def _reachable(candidates: DataFrame) -> DataFrame:
    """Candidates with ``at``, their offset, and whether the chain reaches them.

    Pointer jumping: each round doubles the length of the jumps, so a file of n
    candidates takes log2(n) rounds.
    """
    before = Window.partitionBy("file").orderBy("part", "nth").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = cut_lineage(candidates.select("file", "part", "nth", "size", "declared").withColumn(
        "at", F.coalesce(F.sum(F.col("size") + len(MAGIC)).over(before), F.lit(0)) - len(MAGIC)))
    jumps = placed.where("at >= 0").select("file", "at", (
        F.col("at") + len(MAGIC) + F.col("declared")).alias("to")).where("to is not null")
    reached = placed.where("at = 0").select("file", "at")
    count = 0
    while (now := reached.count()) > count:
        count = now
        reached = cut_lineage(reached.unionAll(
            reached.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at"))
            .join(placed.select("file", "at"), ["file", "at"], "left_semi")).distinct())
        jumps = cut_lineage(jumps.join(
            jumps.select("file", F.col("at").alias("to"), F.col("to").alias("next")), ["file", "to"])
            .select("file", "at", F.col("next").alias("to")))
    return placed.join(reached.withColumn("reached", F.lit(True)), ["file", "at"], "left")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives under ``path``: ``head``, the header lines, and ``block``.

    Where every candidate of a file is as long as it declares, each one's
    successor is the next, and the chain holds as it stands. Only files with
    a break in it need pointer jumping; there, a record takes in the false
    candidates behind it. A record that the file cuts short is left out.
    """
    pieces = _candidates(spark, path)
    wrong = F.coalesce(F.col("size") != F.col("declared"), F.lit(True)) & (F.col("size") > 0)
    broken = written(pieces.where(wrong).select("file").distinct(), "broken-archives")
    whole = pieces.join(broken, "file", "left_anti").where("size > 0")

    records = whole.select("file", "head", F.expr(
        f"substring(value, length(head) + {len(END) + 1}, length(value) - length(head) - {2 * len(END)})")
        .alias("block"))
    if broken.isEmpty():
        return records
    doubtful = written(pieces.join(broken, "file", "left_semi"), "broken-archive-pieces")
    found = _reachable(doubtful)
    so_far = Window.partitionBy("file").orderBy("at")
    owned = found.where("at >= 0").withColumn("owner", F.last(
        F.when(F.col("reached"), F.col("at")), ignorenulls=True).over(so_far))
    joined = (doubtful.select("file", "part", "nth", "value")
              .join(owned.select("file", "part", "nth", "at", "owner"), ["file", "part", "nth"])
              .groupBy("file", "owner").agg(F.array_join(F.transform(F.sort_array(F.collect_list(
                  F.struct("at", "value"))), lambda p: p["value"]), MAGIC).alias("value")))
    length = F.col("declared") - F.octet_length("head") - 2 * len(END)
    block = F.decode(F.substring(F.encode("value", "UTF-8"), F.octet_length("head") + len(END) + 1,
                                 length.cast("int")), "UTF-8")
    mended = (joined.withColumn("head", F.substring_index("value", END, 1))
              .withColumn("declared", F.octet_length("head") + 2 * len(END) + F.expr(
                  "try_cast(regexp_extract(head, '(?im)^Content-Length: *([0-9]+)', 1) as long)"))
              .where("octet_length(value) >= declared")
              .select("file", "head", block.alias("block")))
    return records.unionAll(mended)


def payloads(records: DataFrame) -> DataFrame:
    """Page, payload and its size and digest for each record of ``write_archives``.

    A revisit has no payload of its own; its size and digest are those of the
    response that it refers to.
    """
    page = lambda name: F.expr(f"try_cast(regexp_extract(head, '(?im)^{name}: *<urn:page:([^>]*)>', 1)"
                               " as long)")
    text = F.substring(F.col("block"), F.length(F.substring_index("block", END, 1)) + len(END) + 1,
                       F.length("block"))
    rows = records.select(
        page("WARC-Record-ID").alias("page_id"), _header("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"), text.alias("payload"),
        F.regexp_extract("block", r"Content-Length: *(\d+)", 1).cast("long").alias("named_bytes"),
        F.regexp_extract("head", "WARC-Payload-Digest: *sha1:([A-Z2-7]+)", 1).alias("named_digest"))
    revisit = F.col("record_type") == "revisit"
    return rows.select(
        "page_id", F.when(revisit, F.col("named_bytes")).otherwise(
            F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.col("named_digest")).otherwise(base32_sha1(F.col("payload")))
        .alias("payload_digest"), "record_type", "refers_to",
        F.when(~revisit, F.col("payload")).alias("payload"))
