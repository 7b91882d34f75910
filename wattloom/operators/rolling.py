"""Rolling correlation over a trailing time window, at a cost independent of the window size."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattloom.functions.clock import MICROS_PER_HOUR, HOURS_PER_WEEK, to_epoch_micros
from wattloom.functions.moments import NOISE_TOLERANCE, pairwise_complete
from wattloom.functions.values import null_to_zero
from wattloom.operators.joins import shuffle_partitions
from wattloom.schemas import SUBSTATION, TIME

# The two sorts in each task use about 500 bytes per row.
ROWS_PER_TASK = 250_000


def _running_moments(window: WindowSpec) -> Column:
    """Return a struct of the running count, means, minima, maxima and co-moments of `x` and `y`."""
    n = F.count("x").over(window)
    return F.struct(
        n.alias("n"),
        (F.covar_pop("x", "y").over(window) * n).alias("xy"),
        *((F.var_pop(name).over(window) * n).alias(name + name) for name in "xy"),
        *(F.avg(name).over(window).alias(f"mean_{name}") for name in "xy"),
        *(F.min(name).over(window).alias(f"min_{name}") for name in "xy"),
        *(F.max(name).over(window).alias(f"max_{name}") for name in "xy"),
    )


def _merge_comoment(first_col: str, second_col: str) -> Column:
    """Merge the centred sums of products of `head` and `tail` (Chan, Golub and LeVeque, 1979)."""
    head, tail = F.col("head"), F.col("tail")
    mean_deltas = [
        head[f"mean_{name}"] - tail[f"mean_{name}"] for name in (first_col, second_col)
    ]
    correction = (
        mean_deltas[0]
        * mean_deltas[1]
        * F.try_divide(head["n"] * tail["n"], head["n"] + tail["n"])
    )
    return (
        null_to_zero(head[first_col + second_col])
        + null_to_zero(tail[first_col + second_col])
        + null_to_zero(correction)
    )


def _is_non_constant(name: str) -> Column:
    max_value = F.greatest(f"head.max_{name}", f"tail.max_{name}")
    return (
        max_value - F.least(f"head.min_{name}", f"tail.min_{name}") >= NOISE_TOLERANCE
    )


def rolling_correlation(
    hourly_df: DataFrame,
    x: str,
    y: str,
    window_hours: int = HOURS_PER_WEEK,
    min_pairs: int = 24,
    n_tasks: int | None = None,
) -> DataFrame:
    """Compute `n_pairs` and the correlation `r` of `x` and `y` over the `window_hours` ending at each substation-hour.

    A sliding frame aggregates every row `window_hours` times, and subtracting running sums loses precision
    when small values follow large ones. Instead, time is split into blocks of the window length. Each window
    is then the `tail` of one block plus the `head` of the next, both of which are running aggregates.

    Spark sizes tasks by shuffle bytes, but the moments need far more memory than the shuffled rows. For a
    large table, set `n_tasks` so that each task has about `ROWS_PER_TASK` rows.
    """
    window_micros = window_hours * MICROS_PER_HOUR
    x_value, y_value = pairwise_complete(x, y)
    blocks_df = (
        hourly_df.select(
            SUBSTATION,
            TIME,
            x_value.alias("x"),
            y_value.alias("y"),
            to_epoch_micros(TIME).alias("clock"),
        )
        # Force a shuffle: Spark would skip one by substation on input already partitioned that way, whatever the task size.
        .withColumn("lane", F.hash(SUBSTATION))
        .repartition(n_tasks or shuffle_partitions(hourly_df), "lane")
        .withColumn("offset", F.pmod("clock", F.lit(window_micros)))
        .withColumn("block", F.col("clock") - F.col("offset"))
    )
    block_window = Window.partitionBy("lane", SUBSTATION, "block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    heads_df = blocks_df.withColumn(
        "head", _running_moments(block_window.orderBy("offset"))
    )

    # Copy each row into the previous block as a probe with null values, to read that block's tail aggregate.
    is_probe = F.col("visiting")
    exploded_df = heads_df.withColumn(
        "visiting", F.explode(F.lit([False, True]))
    ).withColumns(
        {
            "block": F.when(is_probe, F.col("block") - window_micros).otherwise(
                F.col("block")
            ),
            "head": F.when(is_probe, F.col("head")),
            "x": F.when(~is_probe, F.col("x")),
            "y": F.when(~is_probe, F.col("y")),
        }
    )
    reverse_window = block_window.orderBy(F.desc("offset"), is_probe.desc())
    moments_df = exploded_df.withColumn("tail", _running_moments(reverse_window)).where(
        is_probe
    )

    n_pairs = F.col("head.n") + F.col("tail.n")
    r = F.try_divide(
        _merge_comoment("x", "y"),
        F.sqrt(_merge_comoment("x", "x") * _merge_comoment("y", "y")),
    )
    is_defined = (n_pairs >= min_pairs) & _is_non_constant("x") & _is_non_constant("y")
    return moments_df.select(
        SUBSTATION, TIME, n_pairs.alias("n_pairs"), F.when(is_defined, r).alias("r")
    )
