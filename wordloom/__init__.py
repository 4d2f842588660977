"""wordloom: corpus text statistics as Spark DataFrame jobs.

Word and word-initial counts, ordered term co-occurrence (as pairs or as
per-term stripes), co-occurrence relative frequency and a TF-IDF weighted
inverted index, read from line and document corpora and written as sorted,
term-partitioned text output.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark's own expressions; only the sinks run actions.
"""

__version__ = "0.1.0"
