"""Stability and accuracy metrics, computed from histograms to avoid sorting any group's rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.operators.running import running_totals
from strongroom.operators.skew import skew_join

BINS = 10
_SCORE_STEPS = 10_000


def decile_edges(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute exact decile ``edges`` per group: the values at ranks ceil(k*n/10) for k from 1 to 9."""
    counts = df.groupBy(group_col, value_col).agg(F.expr("count(*) AS n"))
    ranked = running_totals(counts, [group_col, value_col], {"rows": "n"})
    group_stats = ranked.groupBy(group_col).agg(
        F.expr("min(running_rows - n) AS rows_before"), F.expr("sum(n) AS group_rows")
    )
    position = f"rows_before + (k * group_rows + {BINS - 1}) div {BINS}"
    return (
        skew_join(ranked, group_stats, group_col)
        .selectExpr("*", f"explode(sequence(1, {BINS - 1})) AS k")
        .filter(f"{position} BETWEEN running_rows - n + 1 AND running_rows")
        .groupBy(group_col)
        .agg(F.sort_array(F.collect_list(value_col)).alias("edges"))
    )


def bin_number(value_col: str, edges_col: str) -> Column:
    """Return a value's zero-based bin index: how many of the nine edges are strictly below it."""
    return F.expr(
        " + ".join(f"int({edges_col}[{k}] < {value_col})" for k in range(BINS - 1))
    )


def population_stability(
    df: DataFrame, group_col: str, period_col: str, bin_index: Column
) -> DataFrame:
    """Compute ``row_count`` and ``psi`` per group and period, with its first period as ``baseline``.

    Bin counts are smoothed by adding 0.5, so an empty bin does not make the PSI infinite.
    """
    bin_shares = (
        df.withColumn("_bin", bin_index)
        .groupBy(group_col, period_col)
        .agg(
            F.expr("count(*) AS row_count"),
            *(
                F.expr(
                    f"(count_if(_bin = {k}) + 0.5D) / (count(*) + {BINS / 2}D) AS share_{k}"
                )
                for k in range(BINS)
            ),
        )
    )
    window = f"OVER (PARTITION BY {group_col} ORDER BY {period_col})"
    psi_terms = (
        f"(share_{k} - first(share_{k}) {window}) * ln(share_{k} / first(share_{k}) {window})"
        for k in range(BINS)
    )
    return bin_shares.selectExpr(
        group_col,
        period_col,
        f"first({period_col}) {window} AS baseline",
        "row_count",
        f"{' + '.join(psi_terms)} AS psi",
    )


def compute_score_metrics(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``mean_score``, ``label_rate``, ``brier_score`` and ``auc`` (ROC AUC) per group,
    from rows with a ``score`` between 0 and 1 and a ``label`` of 0, 1 or null (not yet known).

    Scores that agree to four decimal places count as tied. ``auc`` is null unless both labels occur.
    """
    histogram = predictions.groupBy(
        *group_cols, F.expr(f"int(score * {_SCORE_STEPS}) AS step")
    ).agg(
        F.expr("count(*) AS n"),
        F.expr("sum(score) AS scores"),
        F.expr("double(count_if(label = 1)) AS ones"),
        F.expr("double(count_if(label = 0)) AS zeros"),
        F.expr("sum(pow(score - label, 2)) AS errors"),
    )
    negatives_below = f"sum(zeros) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY step) - zeros / 2"
    return (
        histogram.selectExpr("*", f"{negatives_below} AS outranked")
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(scores) / sum(n) AS mean_score"),
            F.expr("try_divide(sum(ones), sum(ones + zeros)) AS label_rate"),
            F.expr("try_divide(sum(errors), sum(ones + zeros)) AS brier_score"),
            F.expr("try_divide(sum(ones * outranked), sum(ones) * sum(zeros)) AS auc"),
        )
    )
