"""The seven corpus programs, each from an input location to a new output directory.

``input`` is either a folder of corpus tables (``raw_lines`` / ``doc_lines``
with ``source_files`` as parquet) or a directory of text files; the output
directory must not exist.  Run one from the command line with::

    spark-submit wordloom/plans/jobs.py word_count <in> <out>
    python -m wordloom.plans.jobs tfidf_index <in> <out> [R]

Programs:

* ``word_count``: whitespace tokens with case and punctuation kept.
* ``letter_count``: tokens per lowercased initial letter.
* ``cooccurrence_pairs``: every ordered term pair i < j in a line.
* ``cooccurrence_stripes``: per-term maps of later terms, merged, flattened;
  writes the same bytes as ``cooccurrence_pairs``.
* ``relative_frequency``: pair count over the left term's pair total.
* ``relative_frequency_partitioned``: the same in R files (default 2), a
  left term in exactly one.
* ``tfidf_index``: postings ``term TAB doc_id,weight`` in R files (default
  1); lines with a malformed id go to a quarantine directory.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import cooccurrence as co
from wordloom.operators import counts
from wordloom.operators import tfidf as ti
from wordloom.sources import files, sinks
from wordloom.sources import tables as tb


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_table_folder(spark: SparkSession, path: str, table: str) -> bool:
    return _exists(spark, f"{path.rstrip('/')}/{table}.parquet")


def read_line_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Logical lines of a table folder or of text files."""
    if is_table_folder(spark, path, "raw_lines"):
        t = tb.CorpusTables(spark, path)
        return tb.scan_lines(t.raw_lines, t.source_files)
    return files.scan_text_lines(spark, path)


def parse_document_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Parsed document lines (with ``valid``) of a table folder or of text files."""
    if is_table_folder(spark, path, "doc_lines"):
        t = tb.CorpusTables(spark, path)
        return tb.parse_document_lines(t.doc_lines, t.source_files)
    return files.parse_text_documents(spark, path)


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    sinks.sink_key_value(counts.word_count(read_line_corpus(spark, input_path)),
                         ["word"], "count", output_path)


def letter_count_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    sinks.sink_key_value(counts.letter_count(read_line_corpus(spark, input_path)),
                         ["letter"], "count", output_path)


def cooccurrence_pairs_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    pairs = co.cooccurrence_pairs(read_line_corpus(spark, input_path))
    sinks.sink_key_value(pairs, ["w1", "w2"], "cnt", output_path, in_order=True)


def cooccurrence_stripes_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    pairs = co.cooccurrence_pairs(read_line_corpus(spark, input_path))
    flat = co.cooccurrence_from_stripes(co.partial_stripes(pairs, in_order=True))
    sinks.sink_key_value(flat, ["w1", "w2"], "cnt", output_path, in_order=True)


def relative_frequency_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    rf = co.relative_frequency(read_line_corpus(spark, input_path))
    sinks.sink_key_value(rf, ["w1", "w2"], "rel_freq", output_path, in_order=True)


def relative_frequency_partitioned_job(spark: SparkSession, input_path: str, output_path: str,
                                       num_files: int = 2) -> None:
    rf = co.relative_frequency(read_line_corpus(spark, input_path))
    sinks.sink_clustered_key_value(rf, "w1", ["w1", "w2"], "rel_freq", output_path, num_files, in_order=True)


def tfidf_index_job(spark: SparkSession, input_path: str, output_path: str, num_files: int = 1,
                    quarantine_path: str | None = None) -> None:
    """Write the index; rejected lines go to ``quarantine_path`` (default ``<out>.quarantine``)."""
    quarantine_path = quarantine_path or f"{output_path.rstrip('/')}.quarantine"
    for path in (output_path, quarantine_path):
        if _exists(spark, path):
            raise FileExistsError(f"output directory exists: {path}")
    parsed = parse_document_corpus(spark, input_path)
    records = parsed.where("valid").select("doc_id", "body")
    sinks.sink_postings(ti.tfidf(records), output_path, num_files)
    bad_cols = [c for c in ("file_id", "line_no", "id_text", "raw") if c in parsed.columns]
    (parsed.where(~F.col("valid")).select(*bad_cols)
     .write.mode("errorifexists").parquet(quarantine_path))


# ---------------------------------------------------------------- read-back parsers

def _split_last_tab(record: str = "record"):
    value = F.substring_index(record, "\t", -1)
    return F.substring(F.col(record), F.lit(1), F.length(record) - F.length(value) - 1), value


def read_key_value(spark: SparkSession, path: str, key: str, value: str, value_type: str) -> DataFrame:
    k, v = _split_last_tab()
    return sinks.read_records(spark, path).select(k.alias(key), v.cast(value_type).alias(value))


def read_pair_value(spark: SparkSession, path: str, value: str, value_type: str) -> DataFrame:
    k, v = _split_last_tab()
    return sinks.read_records(spark, path).select(
        F.substring_index(k, " ", 1).alias("w1"), F.substring(k, F.instr(k, " ") + 1, F.length(k)).alias("w2"),
        v.cast(value_type).alias(value))


def read_postings(spark: SparkSession, path: str) -> DataFrame:
    k, v = _split_last_tab()
    return sinks.read_records(spark, path).select(
        k.alias("term"), F.substring_index(v, ",", 1).cast("bigint").alias("doc_id"),
        F.substring_index(v, ",", -1).cast("double").alias("weight"))


PROGRAMS = {
    "word_count": word_count_job,
    "letter_count": letter_count_job,
    "cooccurrence_pairs": cooccurrence_pairs_job,
    "cooccurrence_stripes": cooccurrence_stripes_job,
    "relative_frequency": relative_frequency_job,
    "relative_frequency_partitioned": relative_frequency_partitioned_job,
    "tfidf_index": tfidf_index_job,
}


def main(argv: list[str]) -> int:
    if len(argv) < 3 or argv[0] not in PROGRAMS:
        print(f"usage: jobs {{{','.join(PROGRAMS)}}} <in> <out> [R]", file=sys.stderr)
        return 2
    from wordloom.session import build_session
    spark = build_session()
    extra = [int(a) for a in argv[3:4]]
    PROGRAMS[argv[0]](spark, argv[1], argv[2], *extra)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
