"""Text quality rules: fixed limits, then robust multivariate outliers.

Each document's statistics are turned into a short vector.  Per language and
source, the centre and spread of ordinary documents are estimated by the
minimum covariance determinant: of all subsets with a given share of the
documents, the one whose covariance has the smallest determinant.  From two
starting points, steps that keep the closest share and estimate anew lower the
determinant until it settles.  Documents too far from the centre, in
Mahalanobis distance, are rejected.

Everything is built from Spark's own functions; a group, however large, only
passes through aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.plan import broadcast_if_small, written

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5

# Share of a group that the estimate rests on, and steps from each start.
SUPPORT = 0.75
STEPS = 4
# Chi-square with 4 degrees of freedom: its median, and the value exceeded by one in a million.
CHI2_MEDIAN = 3.3567
CHI2_CUTOFF = 33.3768
# Least standard deviation of each vector element.  Most documents of a clean
# group have no symbols or repeats at all, which must not make one a reason.
# Repeats alone are one from this share of what the fixed limits leave possible:
# all lines, and MAX_REPEATED of the words.
REPEATS_REJECTED = 0.75
LEAST_SPREAD = (0.06, 0.1, (REPEATS_REJECTED / CHI2_CUTOFF) ** 0.5, (REPEATS_REJECTED * MAX_REPEATED / CHI2_CUTOFF) ** 0.5)

_STATS = "text_statistics"
_GROUP = ["group_lang", "group_source"]
_D = len(LEAST_SPREAD)


def _repeated_words(df: DataFrame, words: str, out: str) -> DataFrame:
    """Add ``out``: words that lie in 3-word windows found at least twice in ``words``.

    Windows are 64-bit hashes whose low bits give way to the window's position;
    after sorting, equal windows are neighbours.
    """
    high = F.expr(f"-shiftleft(1L, length(bin(size({words}))))")  # all bits above those of the longest position
    key = lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(F.col("_high")) + i
    same = lambda a, b: a.bitwiseXOR(b).bitwiseAND(F.col("_high")) == 0
    df = df.withColumn("_high", high)
    df = df.withColumn("_keys", F.sort_array(F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))), key)))
    df = df.withColumn("_at", F.sort_array(F.transform(
        F.filter("_keys", lambda k, i: same(k, F.get("_keys", i - 1)) | same(k, F.get("_keys", i + 1))),
        lambda k: k - k.bitwiseAND(F.col("_high")))))
    covered = F.transform("_at", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_at", i + 1) - p, F.lit(3))))
    return df.withColumn(out, F.aggregate(covered, F.lit(0).cast("bigint"), lambda a, b: a + b)).drop("_high", "_keys", "_at")


def measured(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add the struct ``text_statistics`` to ``docs`` (with ``text``).

    ``n_words``; ``word_chars``, their code points; ``n_symbols``, characters
    of ``#*$%&|<>``; ``n_lines``, lines with a word; ``n_dup_lines``, those
    equal to an earlier one; ``n_repeat_words``, words in 3-word windows found
    twice or more.  Null text has none of them.  A column of ``docs`` that is
    named ``text_statistics`` is replaced; all others stay as they are.

    The result is written once, so that the texts are read only once and no
    later filter is moved into the expressions that measure them.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    others = F.struct(*[c for c in docs.columns if c != _STATS and (keep_text or c != "text")])
    df = docs.select(others.alias("row"), "text", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"),
                     lines.alias("_lines"))
    df = _repeated_words(df, "_words", "_repeated")
    size = lambda c: F.length(c).cast("bigint")
    n_lines = F.size("_lines").cast("bigint")
    df = df.select("row.*", F.struct(
        F.size("_words").cast("bigint").alias("n_words"),
        size(F.array_join("_words", "")).alias("word_chars"),
        # Most texts have no symbol, which a search tells sooner than a count.
        F.when(text.rlike(f"[{SYMBOLS}]"), size(text) - size(F.translate(text, SYMBOLS, ""))).otherwise(0).alias("n_symbols"),
        n_lines.alias("n_lines"),
        (n_lines - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.col("_repeated").alias("n_repeat_words")).alias(_STATS))
    return written(df, "statistics")


def breaks_limits() -> Column:
    """Too few words, or too many of them repeated."""
    n = F.col(f"{_STATS}.n_words")
    return (n < MIN_WORDS) | (F.col(f"{_STATS}.n_repeat_words") > MAX_REPEATED * n)


def _vectors(df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, the group, and the transformed statistics ``x0 ..``."""
    s = lambda c: F.col(f"{_STATS}.{c}").cast("double")
    words, lines = F.greatest(s("n_words"), F.lit(1.0)), F.greatest(s("n_lines"), F.lit(1.0))
    x = [F.log(F.greatest(s("word_chars"), F.lit(1.0)) / words), F.sqrt(s("n_symbols") / words),
         F.sqrt(s("n_dup_lines") / lines), F.sqrt(s("n_repeat_words") / words)]
    return df.select(*keep, F.coalesce(F.col("lang").cast("string"), F.lit("")).alias(_GROUP[0]),
                     F.coalesce(F.col("source").cast("string"), F.lit("")).alias(_GROUP[1]),
                     *[v.alias(f"x{i}") for i, v in enumerate(x)])


def _factored(df: DataFrame) -> DataFrame:
    """From means ``m*`` and covariances ``c*`` to the covariance's triangular root ``l*`` and ``log_det``."""
    for j in range(_D):
        ridge = F.lit(LEAST_SPREAD[j] ** 2)
        rest = reduce(lambda a, k: a - F.col(f"l{j}{k}") ** 2, range(j), F.col(f"c{j}{j}") + ridge)
        df = df.withColumn(f"l{j}{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))))
        df = df.withColumns({f"l{i}{j}": reduce(lambda a, k: a - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j),
                                                F.col(f"c{j}{i}")) / F.col(f"l{j}{j}") for i in range(j + 1, _D)})
    log_det = reduce(lambda a, b: a + b, [F.log(f"l{i}{i}") * 2 for i in range(_D)])
    return df.withColumn("log_det", log_det).drop(*[f"c{i}{j}" for i in range(_D) for j in range(i, _D)])


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x*`` by ``m*`` and ``l*``."""
    z: list[Column] = []
    for i in range(_D):
        rest = reduce(lambda a, j: a - F.col(f"l{i}{j}") * z[j], range(i), F.col(f"x{i}") - F.col(f"m{i}"))
        z.append(rest / F.col(f"l{i}{i}"))
    return reduce(lambda a, b: a + b, [v * v for v in z])


def _estimates(rows: DataFrame, keys: list[str]) -> DataFrame:
    means = {f"m{i}": F.avg(f"x{i}") for i in range(_D)}
    spread = {f"c{i}{j}": F.covar_pop(f"x{i}", f"x{j}") for i in range(_D) for j in range(i, _D)}
    return _factored(rows.groupBy(*keys).agg(*[v.alias(k) for k, v in (means | spread).items()]))


def ordinary_documents(stats: DataFrame, support: float = SUPPORT, steps: int = STEPS) -> DataFrame:
    """The minimum covariance determinant estimate of each language and source.

    Documents that break the fixed limits take no part.  The closest share is
    cut at an approximate percentile of the distances, whose memory is bounded.
    """
    x = _vectors(stats.where(~breaks_limits()), [])
    keys = [*_GROUP, "start"]
    plain = _estimates(x, _GROUP).withColumn("start", F.lit(0))
    quartiles = x.groupBy(*_GROUP).agg(*[F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75]).alias(f"q{i}") for i in range(_D)])
    central = _factored(quartiles.select(
        *_GROUP, *[F.col(f"q{i}")[1].alias(f"m{i}") for i in range(_D)],
        *[(((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349) ** 2 if i == j else F.lit(0.0)).alias(f"c{i}{j}")
          for i in range(_D) for j in range(i, _D)])).withColumn("start", F.lit(1))
    current = written(plain.unionByName(central), "estimates")
    for _ in range(steps):
        far = x.join(broadcast_if_small(current), _GROUP).select(*keys, *[f"x{i}" for i in range(_D)], _distance().alias("far"))
        limit = far.groupBy(*keys).agg(F.percentile_approx("far", support).alias("limit"), F.percentile_approx("far", 0.5).alias("median"))
        near = far.join(broadcast_if_small(written(limit, "limits")), keys).where("far <= limit")
        current = written(_estimates(near, keys), "estimates")
    far = x.join(broadcast_if_small(current), _GROUP).select(*keys, _distance().alias("far"))
    scale = far.groupBy(*keys).agg(F.greatest(F.lit(1.0), F.percentile_approx("far", 0.5) / CHI2_MEDIAN).alias("scale"))
    best = current.join(scale, keys).groupBy(*_GROUP).agg(F.min_by(F.struct(
        "scale", *[c for c in current.columns if c[0] in "ml" and c != "log_det"]), F.struct("log_det", "start")).alias("best"))
    return written(best.select(*_GROUP, "best.*"), "ordinary")


def judged(stats: DataFrame, ordinary: DataFrame, cutoff: float = CHI2_CUTOFF) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the result of ``measured``, in place of columns so named.

    A document is kept if it meets the fixed limits and lies within ``cutoff``
    of its group's ordinary documents.
    """
    columns = [c for c in stats.columns if c not in ("base_failed", "kept")]
    rows = _vectors(stats.withColumn("base_failed", breaks_limits()),
                    [F.struct(*columns).alias("row"), "base_failed"])
    close = F.coalesce(_distance() <= F.col("scale") * cutoff, F.lit(True))
    return rows.join(broadcast_if_small(ordinary), _GROUP, "left").select(
        "row.*", "base_failed", (~F.col("base_failed") & close).alias("kept"))
