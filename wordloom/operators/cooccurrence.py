"""Ordered term co-occurrence, stripes and relative frequency.

A line's terms are its lowercased ``TERM`` tokens.  Every position pair
``i < j`` of one line is a co-occurrence ``(t_i, t_j)``: n(n-1)/2 pairs per
line, repeats and ``(a, a)`` kept, never across lines, with no window or cap.

Plan shape: pairs are counted where all text that follows their left term has
been brought together (``pair_counts``), so neither pairs nor partial counts
cross a shuffle.  Marginals (pairs started per left term) come with the counts;
alone they have a closed form, ``sum(n - i - 1)`` over occurrences, and never
need the pair expansion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from wordloom.functions.plan import broadcast_if_small
from wordloom.functions.text import pair_count, term_tokens
from wordloom.operators.layout import clustered_in_order
from wordloom.operators.pair_counts import counted_pairs, packed

LINE_KEYS = ["file_id", "line_no", "sub_no"]


def line_terms(lines: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per term: line keys, ``pos`` (0-based), ``term``."""
    keys = LINE_KEYS if keys is None else keys
    return (lines.select(*keys, F.posexplode(term_tokens("line")).alias("pos", "term"))
            .withColumn("pos", F.col("pos").cast("bigint")))


def _position_rows(lines: DataFrame, carry: list[str]) -> DataFrame:
    """Each term occurrence with the whole term array of its line."""
    terms = lines.select(*carry, term_tokens("line").alias("terms"))
    return (terms.where(F.size("terms") >= 2)
            .select(*carry, "terms", F.posexplode("terms").alias("i", "w1")))


def _pair_rows(lines: DataFrame, carry: list[str], with_positions: bool = False) -> DataFrame:
    """Every ordered position pair of every line as ``carry..., [i, j,] w1, w2``."""
    pos = _position_rows(lines, carry)
    suffix = F.slice("terms", F.col("i") + 2, F.size("terms") - F.col("i") - 1)
    if with_positions:
        pairs = pos.select(*carry, "i", "w1", F.posexplode(suffix).alias("k", "w2"))
        return pairs.select(*carry, F.col("i").cast("bigint").alias("i"),
                            (F.col("i") + F.col("k") + 1).cast("bigint").alias("j"), "w1", "w2")
    return (pos.where(F.col("i") < F.size("terms") - 1)
            .select(*carry, "w1", F.explode(suffix).alias("w2")))


def ordered_pairs(lines: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``file_id, line_no, sub_no, i, j, w1, w2`` for every position pair i < j."""
    keys = LINE_KEYS if keys is None else keys
    return _pair_rows(lines, keys, with_positions=True)


def cooccurrence_pairs(lines: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """``[group...,] w1, w2, cnt``: count of each ordered pair, without groups in total order of ``w1, w2``."""
    return counted_pairs(lines, group_cols).drop("marginal")


def term_marginals(lines: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """``[group...,] w1, marginal``: pairs started by each left term (> 0 only).

    For an occurrence at position i of a line of n terms, n - i - 1 pairs
    start there.  This is linear in the tokens: no pair expansion.
    """
    group_cols = group_cols or []
    terms = lines.select(*group_cols, term_tokens("line").alias("terms"))
    occ = (terms.where(F.size("terms") >= 2)
           .select(*group_cols, F.size("terms").alias("n"), F.posexplode("terms").alias("i", "w1")))
    follow = (F.col("n") - F.col("i") - 1).cast("bigint")
    return (occ.where(follow > 0)
            .groupBy(*group_cols, "w1").agg(F.sum(follow).alias("marginal")))


def relative_frequency(lines: DataFrame, group_cols: list[str] | None = None,
                       min_count: int | None = None) -> DataFrame:
    """``[group...,] w1, w2, cnt, rel_freq`` with rel_freq = cnt / marginal(w1).

    The true marginal is used for every right term.  ``min_count`` keeps only
    pairs seen at least that often, still divided by the full marginal.
    """
    group_cols = group_cols or []
    counts = counted_pairs(lines, group_cols)
    if min_count is not None:
        counts = counts.where(F.col("cnt") >= min_count)
    return counts.select(*group_cols, "w1", "w2", "cnt",
                         (F.col("cnt").cast("double") / F.col("marginal").cast("double")).alias("rel_freq"))


def relative_frequency_partitioned(lines: DataFrame, num_partitions: int = 2) -> DataFrame:
    """Relative frequency laid out in R partitions by left term, sorted by (w1, w2).

    Rows come in order, so they are laid out in blocks: only these are sorted.
    """
    laid_out = clustered_in_order(packed(relative_frequency(lines)), "w1", ["before"], num_partitions)
    rows = laid_out.select("w1", F.inline(F.arrays_zip("w2", "cnt", "rel_freq")), F.spark_partition_id().alias("part"))
    return rows.select("w1", "w2", "cnt", "rel_freq", "part")


def _stripe_rows(pair_counts: DataFrame, in_order: bool, whole: bool) -> DataFrame:
    counts = pair_counts.select("w1", "w2", "cnt")
    if not in_order:
        counts = counts.repartition("w1").sortWithinPartitions("w1", "w2")
    return packed(counts, whole).select("w1", "before", F.map_from_arrays("w2", "cnt").alias("stripe"),
                                        F.size("w2").cast("bigint").alias("stripe_size"))


def cooccurrence_stripes(pair_counts: DataFrame, in_order: bool = False) -> DataFrame:
    """``w1, stripe, stripe_size``: per left term, a map right term -> count.

    Built from pair counts, so each map entry arrives as one row and the map
    holds every right term once, entries in ascending key order.  ``in_order``
    says that the rows come as ``cooccurrence_pairs`` gives them, so that none
    has to move.
    """
    return _stripe_rows(pair_counts, in_order, whole=True).drop("before")


def partial_stripes(pair_counts: DataFrame, in_order: bool = False) -> DataFrame:
    """``w1, before, stripe, stripe_size``: each stripe cut into maps of bounded size.

    ``before`` counts the entries of the maps before it, so a stripe can be
    processed in order without any row holding the whole of it.  ``in_order``
    is that of ``cooccurrence_stripes``.
    """
    return _stripe_rows(pair_counts, in_order, whole=False)


def cooccurrence_from_stripes(stripes: DataFrame) -> DataFrame:
    """``w1, w2, cnt, rank``: ``partial_stripes`` flattened in order, rank = position of w2."""
    flat = stripes.select("w1", "before", F.posexplode("stripe").alias("pos", "w2", "cnt"))
    return flat.select("w1", "w2", "cnt", (F.col("before") + F.col("pos") + 1).cast("bigint").alias("rank"))


def top_related_terms(pair_counts: DataFrame, marginals: DataFrame, k: int = 10) -> DataFrame:
    """``w1, rank, w2, cnt, rel_freq``: the k best right terms of each left term.

    Highest rel_freq is highest cnt within a left term; ties by w2 ascending.
    Pairs are ranked by ``cnt`` before the marginals join, so each task sends
    at most k rows per left term to the window (``WindowGroupLimit``), however
    common the term.
    """
    w = Window.partitionBy("w1").orderBy(F.col("cnt").desc(), F.col("w2").asc())
    ranked = pair_counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    rel_freq = F.col("cnt").cast("double") / F.col("marginal").cast("double")
    return ranked.join(marginals, "w1").select("w1", F.col("rank").cast("int"), "w2", "cnt", rel_freq.alias("rel_freq"))


def line_pair_volume(lines: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per line: keys, ``n_terms``, ``n_pairs`` = n(n-1)/2."""
    keys = LINE_KEYS if keys is None else keys
    n = F.size(term_tokens("line")).cast("bigint")
    return lines.select(*keys, n.alias("n_terms")).withColumn("n_pairs", pair_count("n_terms"))


def heaviest_lines(lines: DataFrame, k: int = 100) -> DataFrame:
    """``rank, file_id, line_no, sub_no, n_terms, n_pairs, share``: the k costliest lines.

    Top-k is a per-partition limit and merge; the total is one aggregate row
    joined on a constant key.
    """
    vol = line_pair_volume(lines)
    order = [F.col("n_pairs").desc(), F.col("file_id").asc(), F.col("line_no").asc(),
             F.col("sub_no").asc()]
    top = vol.orderBy(*order).limit(k)
    total = vol.agg(F.sum("n_pairs").alias("_total")).withColumn("_k", F.lit(0))
    ranked = (top.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k")
              .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")))
    share = F.when(F.col("_total") > 0, F.col("n_pairs").cast("double") / F.col("_total").cast("double"))
    return ranked.select("rank", "file_id", "line_no", "sub_no", "n_terms", "n_pairs",
                         share.alias("share"))


def right_marginals(lines: DataFrame) -> DataFrame:
    """``w2, right_marginal``: pairs ended by each right term (> 0 only).

    An occurrence at position j ends j pairs; linear in the tokens.
    """
    terms = lines.select(term_tokens("line").alias("terms"))
    occ = terms.where(F.size("terms") >= 2).select(F.posexplode("terms").alias("j", "w2"))
    return (occ.where(F.col("j") > 0)
            .groupBy("w2").agg(F.sum(F.col("j").cast("bigint")).alias("right_marginal")))


def pair_pmi(lines: DataFrame) -> DataFrame:
    """``w1, w2, cnt, pmi``: pointwise mutual information of each ordered pair.

    pmi = log2(cnt * P / (marginal(w1) * right_marginal(w2))) with P the total
    number of position pairs: how much more often w2 follows w1 than the two
    terms' pair totals alone would predict.  Left marginals come with the
    counts, right ones and P in closed form from the terms.
    """
    counts = counted_pairs(lines)
    right = right_marginals(lines)
    total = right.agg(F.sum("right_marginal").alias("_p"))
    # P is one row: join it on a constant key so it travels as a broadcast.
    joined = (counts.join(broadcast_if_small(right), "w2").withColumn("_one", F.lit(1))
              .join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one"))
    pmi = F.log2(F.col("cnt").cast("double") * F.col("_p").cast("double")
                 / (F.col("marginal").cast("double") * F.col("right_marginal").cast("double")))
    return joined.select("w1", "w2", "cnt", pmi.alias("pmi"))
