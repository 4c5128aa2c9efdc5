"""Exact, repeatable stratified holdouts.

A split holds out ceil(n x fraction) rows of each rating stratum. Strata come
from the type-7 five-number summary of the rating: its distinct values cut
the scale into right-closed intervals, the first also holding the minimum.
Within a stratum rows are ordered by md5('seed:user_id:film_id'), then
user_id, film_id, ts (nulls first) and rating, and the first rows are held.
The order depends only on row values, so the result does not depend on
partitioning or row order, and a retried task reproduces it.

A window over a whole stratum would put up to a quarter of all rows in one
task. Instead each row gets a bucket from the first hex digits of its md5,
as many digits as keep a bucket near ``BOUNDARY_ROWS`` rows (one digit for a
million rows, five for a trillion). Counting rows per (stratum, bucket) gives
a small table; running sums over it locate, per stratum, the one bucket
where the cutoff falls. Rows in earlier buckets are held and rows in later
buckets are kept without sorting or shuffling. Only the boundary bucket is
ranked exactly: its rows are grouped whole first, so exact copies (which
share a key) are ranked as one row with a count and then rebuilt in
chunks by many tasks, however many copies there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.columns import split_order_key
from halfstar.session import materialize

# Row count assumed when the caller gives breaks but no count.
MAX_ROWS_HINT = 10 ** 12
# Target rows in the boundary bucket that one task ranks exactly.
BOUNDARY_ROWS = 1_000_000
PROBABILITIES = [0.0, 0.25, 0.5, 0.75, 1.0]


def rating_breaks(df: DataFrame, target: str = "rating") -> list[float]:
    """Distinct values of the type-7 five-number summary of ``target``."""
    return summary_and_count(df, target)[0]


def summary_and_count(df: DataFrame, target: str = "rating") -> tuple[list[float], int]:
    """(breaks, row count) in one aggregate. Spark's exact percentile keeps
    one counter per distinct value, so it stays small for a rating scale."""
    row = df.agg(F.percentile(target, PROBABILITIES).alias("q"), F.count(F.lit(1)).alias("n")).first()
    if row["q"] is None:
        return [], 0
    return sorted(set(float(v) for v in row["q"])), int(row["n"])


def bucket_digits(n_rows: int) -> int:
    """Hex digits of the md5 prefix so that a bucket holds about
    BOUNDARY_ROWS rows."""
    digits = 1
    while n_rows / (16 ** digits) > BOUNDARY_ROWS:
        digits += 1
    return digits


def stratum_of(target: str, breaks: list[float]):
    """Stratum index: 0 for values <= breaks[1] (including the minimum),
    j for breaks[j] < value <= breaks[j + 1]."""
    v = F.col(target)
    if len(breaks) <= 2:
        return F.lit(0)
    expr = F.when(v <= F.lit(breaks[1]), F.lit(0))
    for j in range(1, len(breaks) - 1):
        expr = expr.when(v <= F.lit(breaks[j + 1]), F.lit(j))
    return expr.otherwise(F.lit(len(breaks) - 2))


def _split_folds(df: DataFrame, seeds: dict[int, int], fraction: float,
                 breaks: list[float], target: str, n_rows: int) -> DataFrame:
    """Rows of ``df`` once per fold with ``fold`` and ``held``. A row's buckets are
    needed for counting and for labelling. With several folds they are written in
    between, a few bytes per fold, so that each md5 is taken once."""
    digits = bucket_digits(n_rows)
    columns = df.columns
    folds = sorted(seeds)
    buckets = F.array(*[F.substring(split_order_key(seeds[k]), 1, digits) for k in folds])
    rows = df.select("*", stratum_of(target, breaks).alias("_stratum"), buckets.alias("_buckets"))
    if len(folds) > 1:
        rows = materialize(rows, "fold-buckets")
    x = (rows.select(*columns, "_stratum", F.posexplode("_buckets").alias("_place", "_bucket"))
         .withColumn("fold", F.col("_place") + folds[0]).drop("_place"))
    counts = x.groupBy("fold", "_stratum", "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("fold", "_stratum").orderBy("_bucket")
    cum = (counts.withColumn("_after", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_total", F.sum("_c").over(Window.partitionBy("fold", "_stratum")))
           .withColumn("_cut", F.ceil(F.col("_total") * F.lit(float(fraction))))
           .withColumn("_before", F.col("_after") - F.col("_c")))
    # One boundary bucket per (fold, stratum): the first whose running count
    # reaches the cutoff; a cutoff of 0 has none and holds nothing. The table
    # has at most folds x 4 rows, so it is broadcast.
    boundary = (cum.where((F.col("_before") < F.col("_cut")) & (F.col("_after") >= F.col("_cut")))
                .select("fold", "_stratum", F.col("_bucket").alias("_bb"),
                        (F.col("_cut") - F.col("_before")).alias("_left")))
    x = x.join(F.broadcast(boundary), ["fold", "_stratum"], "left")
    at_boundary = F.coalesce(F.col("_bucket") == F.col("_bb"), F.lit(False))
    settled = (x.where(~at_boundary)
               .withColumn("held", F.coalesce(F.col("_bucket") < F.col("_bb"), F.lit(False)))
               .select(*columns, "fold", "held"))
    seed = F.element_at(F.array(*[F.lit(seeds[k]) for k in folds]), (F.col("fold") - folds[0] + 1).cast("int"))
    return settled.unionByName(_rank_boundary(x.where(at_boundary).withColumn("_key", split_order_key(seed)), columns, target))


def _rank_boundary(rows: DataFrame, columns: list[str], target: str) -> DataFrame:
    """Label the rows of each (fold, stratum)'s boundary bucket.

    Copies of a row share its md5 key, so one repeated row could fill a
    bucket. Rows are therefore first grouped whole, with their number of
    copies; the partial aggregate collapses copies on the map side. Only the
    distinct rows are ranked, in the documented order and then by the
    remaining columns, so rows that tie in the whole order are identical.
    A running sum of copies gives each distinct row its number of held
    copies, and ``_expand_copies`` turns the counts back into rows.
    """
    rest = [c for c in columns if c not in ("user_id", "film_id", "ts", target)]
    order = ["_key", "user_id", "film_id", "ts", target, *rest]
    groups = (rows.groupBy("fold", "_stratum", "_left", *order)
              .agg(F.count(F.lit(1)).alias("_copies")))
    w = (Window.partitionBy("fold", "_stratum")
         .orderBy(*[F.col(c).asc_nulls_first() for c in order])
         .rowsBetween(Window.unboundedPreceding, 0))
    before = F.sum("_copies").over(w) - F.col("_copies")
    groups = groups.withColumn("_held", F.least(F.greatest(F.col("_left") - before, F.lit(0)),
                                                F.col("_copies")))
    return _expand_copies(groups, columns)


def _expand_copies(groups: DataFrame, columns: list[str], chunk_rows: int | None = None) -> DataFrame:
    """One output row per copy: ``_held`` held and ``_copies - _held`` kept
    copies of each grouped row. Copies are cut into chunks of at most
    ``chunk_rows`` and the chunks are spread over tasks before they are
    expanded, so a row repeated billions of times is rebuilt by many
    tasks."""
    size = F.lit(chunk_rows or BOUNDARY_ROWS)
    chunk = F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / size))).alias("_chunk")
    chunks = groups.select(*columns, "fold", "_copies", "_held", chunk)
    first = F.col("_chunk") * size
    n = F.least(F.col("_copies") - first, size)
    n_held = F.least(F.greatest(F.col("_held") - first, F.lit(0)), n)
    parts = F.explode(F.array(F.struct(F.lit(True).alias("held"), n_held.alias("n")),
                              F.struct(F.lit(False).alias("held"), (n - n_held).alias("n")))).alias("_p")
    pieces = (chunks.repartition("fold", *columns, "_chunk")
              .select(*columns, "fold", parts)
              .where(F.col("_p.n") > 0))
    return (pieces.select(*columns, "fold", F.col("_p.held").alias("held"),
                          F.explode(F.sequence(F.lit(1), F.col("_p.n"))).alias("_i"))
            .select(*columns, "fold", "held"))


def stratified_split(df: DataFrame, seed: int = 1, fraction: float = 0.1,
                     target: str = "rating", breaks: list[float] | None = None) -> DataFrame:
    """``df`` with a boolean ``held``: the seeded holdout of ceil(n x fraction)
    rows per stratum. ``df`` needs user_id, film_id, ts and ``target``."""
    if breaks is None:
        breaks, n = summary_and_count(df, target)
    else:
        n = MAX_ROWS_HINT
    return _split_folds(df, {0: seed}, fraction, breaks, target, n).drop("fold")


def repeated_holdout(df: DataFrame, folds: int = 10, first_seed: int = 201,
                     fraction: float = 0.2, target: str = "rating") -> DataFrame:
    """``folds`` independent, overlapping holdouts: fold k uses seed
    first_seed + k - 1; strata come from all of ``df``. One row per fold and
    input row, with ``fold`` and ``held``."""
    seeds = {k: first_seed + k - 1 for k in range(1, folds + 1)}
    breaks, n = summary_and_count(df, target)
    return _split_folds(df, seeds, fraction, breaks, target, n) \
        .withColumn("fold", F.col("fold").cast("int"))


def repair_holdout(split: DataFrame) -> DataFrame:
    """Keep a held row held only if its user and its film each occur in a
    kept row, checked once against the kept rows. Adds ``side``:
    'validation' or 'dev'. The repair reads the split four times, so the split
    is written to the shared folder first; of the result only the held rows,
    which alone can change, are written again."""
    split = materialize(split, "holdout")
    kept = split.where(~F.col("held"))
    users = kept.select("user_id").distinct().withColumn("_u", F.lit(True))
    films = kept.select("film_id").distinct().withColumn("_f", F.lit(True))
    held = (split.where(F.col("held"))
            .join(users, "user_id", "left").join(films, "film_id", "left")
            .withColumn("side", F.when(F.col("_u") & F.col("_f"), F.lit("validation"))
                        .otherwise(F.lit("dev")))
            .drop("_u", "_f"))
    return kept.withColumn("side", F.lit("dev")).unionByName(materialize(held, "repaired")).drop("held")


def three_way_split(valid: DataFrame, validation_seed: int = 1, validation_fraction: float = 0.1,
                    test_seed: int = 99, test_fraction: float = 0.2) -> DataFrame:
    """Label each valid rating 'train', 'test' or 'validation': a repaired
    holdout for validation, then an unrepaired holdout of the rest for test,
    with strata recomputed on the rest."""
    first = repair_holdout(stratified_split(valid, validation_seed, validation_fraction))
    validation = first.where(F.col("side") == "validation").drop("side")
    dev = first.where(F.col("side") == "dev").drop("side")
    second = stratified_split(dev, test_seed, test_fraction)
    return (second.withColumn("split", F.when(F.col("held"), F.lit("test")).otherwise(F.lit("train")))
            .drop("held")
            .unionByName(validation.withColumn("split", F.lit("validation"))))
