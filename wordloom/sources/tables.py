"""Scans of the corpus tables: the line corpus and the document corpus.

The corpora arrive as tables: ``raw_lines`` and ``doc_lines`` hold the lines
of every file as a reader that splits only on LF delivers them, possibly
more than once, and ``source_files`` is the file manifest.  The scans here
apply the directory-scan rules (hidden files skipped, each line once, byte
order marks and CR endings handled) so that every operator downstream sees
the same clean input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.plan import broadcast_if_small
from wordloom.functions.text import DIGITS_PATTERN

TABLE_NAMES = ("corpora", "source_files", "raw_lines", "doc_lines", "search_requests")


@dataclass
class CorpusTables:
    """Lazily read parquet tables of one data set folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    @property
    def raw_lines(self) -> DataFrame:
        return self.table("raw_lines")

    @property
    def doc_lines(self) -> DataFrame:
        return self.table("doc_lines")

    @property
    def source_files(self) -> DataFrame:
        return self.table("source_files")

    @property
    def corpora(self) -> DataFrame:
        return self.table("corpora")

    @property
    def search_requests(self) -> DataFrame:
        return self.table("search_requests")


def is_hidden_path(path: str | Column) -> Column:
    """True when the base name (after the last /) starts with _ or ."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"[^/]*$", 0).rlike(r"^[_.]")


def visible_files(source_files: DataFrame) -> DataFrame:
    """``file_id, corpus_id`` of the files a directory scan reads."""
    return (source_files.where(~is_hidden_path("path"))
            .select("file_id", "corpus_id"))


def hidden_files(source_files: DataFrame) -> DataFrame:
    """``file_id`` of the files a directory scan skips (a small share of the manifest)."""
    return source_files.where(is_hidden_path("path")).select("file_id")


def without_hidden(rows: DataFrame, source_files: DataFrame, keep_corpus: bool) -> DataFrame:
    """Drop rows of hidden files; with ``keep_corpus`` also attach ``corpus_id``.

    Without the corpus, the anti-join only needs the hidden files, which is
    the side most likely to fit a broadcast; with it, every visible file's
    corpus is joined.  Either side is broadcast only after a size check.
    """
    if keep_corpus:
        return rows.join(broadcast_if_small(visible_files(source_files)), "file_id", "inner")
    return rows.join(broadcast_if_small(hidden_files(source_files)), "file_id", "left_anti")


def _strip_trailing_cr(c: Column) -> Column:
    return F.regexp_replace(c, r"\r\z", "")


def scan_lines(raw_lines: DataFrame, source_files: DataFrame,
               keep_corpus: bool = False, keep_first_batch: bool = False, keep_written: bool = False) -> DataFrame:
    """Logical lines of every non-hidden file: ``file_id, line_no, sub_no, line``.

    Each ``(file_id, line_no)`` is taken once (repeats and re-deliveries carry
    the same text); null lines give no row; line 0 loses one leading U+FEFF;
    one trailing CR is removed and the rest of the text is split at every CR,
    piece k becoming ``sub_no`` k.  Empty lines are kept as rows.
    ``keep_first_batch`` and ``keep_written`` add the ``batch_id`` and
    ``written_at`` of the first delivery.

    Plan: hidden files are removed by a map-side anti-join when their
    list is checked small (otherwise a shuffled join, whose hot files adaptive
    execution splits), then one shuffle on ``(file_id, line_no)`` removes the
    copies, carrying only the three columns needed.
    """
    by_batch = keep_first_batch or keep_written
    cols = ["file_id", "line_no", "line"] + (["batch_id"] if by_batch else []) + (["written_at"] if keep_written else [])
    lines = without_hidden(raw_lines.where(F.col("line").isNotNull()).select(*cols), source_files, keep_corpus)
    carry = (["corpus_id"] if keep_corpus else []) + (["batch_id"] if keep_first_batch else []) \
        + (["written_at"] if keep_written else [])
    if by_batch:
        # Copies differ only in their arrival batch; keep the earliest.
        others = [c for c in lines.columns if c not in ("file_id", "line_no", "batch_id")]
        lines = lines.groupBy("file_id", "line_no").agg(
            F.min("batch_id").alias("batch_id"),
            *[(F.min_by(c, "batch_id") if c == "written_at" else F.first(c)).alias(c) for c in others])
    else:
        lines = lines.dropDuplicates(["file_id", "line_no"])
    return logical_lines(lines, carry)


def logical_lines(lines: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Row-wise part of the line scan: BOM on line 0, trailing CR, CR splits.

    ``lines`` holds one delivered line per row (``file_id, line_no, line``);
    the result has one row per logical line with ``sub_no``.
    """
    carry = carry or []
    text = F.when(F.col("line_no") == 0, F.regexp_replace("line", "^\ufeff", "")).otherwise(F.col("line"))
    text = _strip_trailing_cr(text)
    pieces = F.when(text == "", F.array(F.lit(""))).otherwise(F.split(text, "\r", -1))
    return (lines.where(F.col("line").isNotNull())
            .select("file_id", "line_no", *carry, F.posexplode(pieces).alias("sub_no", "line"))
            .withColumn("sub_no", F.col("sub_no").cast("bigint")))


def parse_document_lines(doc_lines: DataFrame, source_files: DataFrame,
                         keep_corpus: bool = False) -> DataFrame:
    """Every non-blank document line once, split into id text and body.

    Columns: ``file_id, line_no, raw, id_text, body, doc_id, valid``
    (plus ``corpus_id`` when asked).  ``doc_id`` is null and ``valid`` false
    when the id text is not one or more ASCII digits fitting a signed 64-bit
    integer (leading zeros allowed).
    """
    rows = doc_lines.where(F.col("raw").isNotNull()).select("file_id", "line_no", "raw")
    rows = without_hidden(rows, source_files, keep_corpus).dropDuplicates(["file_id", "line_no"])
    return parse_id_and_body(rows, ["corpus_id"] if keep_corpus else [])


def parse_id_and_body(rows: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Row-wise part of the document scan for rows ``file_id, line_no, raw``.

    Drops null, blank and space-only lines; adds ``id_text``, ``body``,
    ``valid`` and ``doc_id``.
    """
    carry = carry or []
    rows = rows.where(F.col("raw").isNotNull())
    line = _strip_trailing_cr(F.col("raw"))
    rows = rows.withColumn("_line", line).where(~F.col("_line").rlike(r"\A *\z"))
    rows = rows.withColumn("_t", F.regexp_replace("_line", "^ +", ""))
    space_at = F.instr(F.col("_t"), " ")
    rows = rows.select(
        "file_id", "line_no", *carry, "raw",
        F.substring_index("_t", " ", 1).alias("id_text"),
        F.when(space_at > 0, F.expr("substring(_t, instr(_t, ' ') + 1)")).otherwise(F.lit("")).alias("body"))
    as_long = F.expr("try_cast(id_text AS BIGINT)")
    valid = F.col("id_text").rlike(DIGITS_PATTERN) & as_long.isNotNull()
    return (rows.withColumn("valid", valid)
            .withColumn("doc_id", F.when(F.col("valid"), as_long)))


def scan_documents(doc_lines: DataFrame, source_files: DataFrame,
                   keep_corpus: bool = False) -> DataFrame:
    """Valid document records: ``file_id, line_no, doc_id, body``.

    One record per line; lines sharing a doc_id stay separate records.
    """
    parsed = parse_document_lines(doc_lines, source_files, keep_corpus)
    cols = ["file_id", "line_no"] + (["corpus_id"] if keep_corpus else []) + ["doc_id", "body"]
    return parsed.where("valid").select(*cols)


def quarantined_documents(doc_lines: DataFrame, source_files: DataFrame) -> DataFrame:
    """Lines rejected for a malformed id: ``file_id, line_no, path, id_text, raw``."""
    parsed = parse_document_lines(doc_lines, source_files)
    bad = parsed.where(~F.col("valid")).select("file_id", "line_no", "id_text", "raw")
    paths = source_files.select("file_id", "path")
    return bad.join(paths, "file_id", "left").select("file_id", "line_no", "path", "id_text", "raw")


def with_corpus_name(df: DataFrame, corpora: DataFrame, kind: str | None = None) -> DataFrame:
    """Replace ``corpus_id`` with the corpus ``name`` as column ``corpus``."""
    names = corpora
    if kind is not None:
        names = names.where(F.col("kind") == kind)
    names = broadcast_if_small(names.select("corpus_id", F.col("name").alias("corpus")))
    return df.join(names, "corpus_id", "inner").drop("corpus_id")
