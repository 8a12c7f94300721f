"""Analyze how the probability of a keyword match varies with thread length.

A thread is the set of comments whose latest fetches share a ``link_id``.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from threadmill.functions.keywords import DEFAULT_KEYWORDS
from threadmill.operators.fetches import latest_fetch
from threadmill.operators.keyword_rates import flag_keyword_comments
from threadmill.operators.ordering import with_running_total
from threadmill.operators.skew import lookup_join
from threadmill.sources.scratch import materialize, create_snapshot

_MAX_NEWTON_STEPS = 200
_TOLERANCE = 1e-8


def first_match_per_thread(
    comments: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return ``n_comments``, ``n_matches``, the ``first`` match and ``first_position`` per thread.

    Comments are ordered by timestamp (nulls last), then by name. The position is computed by
    counting comments up to the first match, which avoids sorting each thread.
    """
    flagged = materialize(_flag_thread_comments(comments, keywords, "created_utc"))
    sort_key = F.struct(
        F.isnull("created_utc").alias("is_undated"), "created_utc", "name"
    )
    threads = materialize(
        flagged.groupBy("link_id").agg(
            F.count("*").alias("n_comments"),
            F.count_if("is_match").alias("n_matches"),
            F.min(F.when(F.col("is_match"), sort_key)).alias("first"),
        )
    )
    first_matches = threads.filter(F.col("n_matches") > 0).select("link_id", "first")
    positions = (
        lookup_join(flagged, first_matches, "link_id")
        .groupBy("link_id")
        .agg(F.count_if(sort_key <= F.col("first")).alias("first_position"))
    )
    return threads.join(positions, "link_id", "left")


def time_to_first_keyword(
    comments: DataFrame,
    submissions: DataFrame,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Return the position of and elapsed seconds to the first match, for threads that have one."""
    start_times = latest_fetch(submissions, "created_utc").toDF(
        "link_id", "started_utc"
    )
    matched = first_match_per_thread(comments, keywords).filter(F.col("n_matches") > 0)
    return matched.join(start_times, "link_id", "left").select(
        "link_id",
        F.col("first.name").alias("first_name"),
        "first_position",
        "n_comments",
        "n_matches",
        (F.col("first.created_utc") - F.col("started_utc")).alias("seconds_to_first"),
    )


def survival_curve(
    comments: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Compute the Kaplan-Meier probability that a thread has a match at or before ``position``.

    A thread is at risk until its first match, or is censored at its last comment if it has none.
    """
    exit_counts = (
        first_match_per_thread(comments, keywords)
        .groupBy(F.coalesce("first_position", "n_comments").alias("position"))
        .agg(F.count("*").alias("n_exits"), F.count("first_position").alias("n_first"))
    )
    events = (
        with_running_total(exit_counts, F.col("n_exits"), [F.desc("position")])
        .filter(F.col("n_first") > 0)
        .select("position", F.col("running_total").alias("n_at_risk"), "n_first")
    )
    hazard = F.col("n_first") / F.col("n_at_risk")
    probability = F.when(hazard == 1, 1.0).otherwise(-F.expm1("running_total"))
    log_survival = with_running_total(events, F.log1p(-hazard), ["position"])
    return log_survival.select(*events.columns, probability.alias("probability"))


def thread_sizes(
    comments: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return ``(size, n_threads, n_with_match, n_matches)`` for each distinct thread size."""
    threads = (
        _flag_thread_comments(comments, keywords)
        .groupBy("link_id")
        .agg(F.count("*").alias("size"), F.count_if("is_match").alias("n_matches"))
    )
    return threads.groupBy("size").agg(
        F.count("*").alias("n_threads"),
        F.count_if(F.col("n_matches") > 0).alias("n_with_match"),
        F.sum("n_matches").alias("n_matches"),
    )


def rate_by_thread_size(
    comments: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Compute the observed and expected share of threads with a match per power-of-two size bucket.

    ``chance_share`` is the expected share if every comment matched independently at the same rate.
    """
    size = F.col("size")
    n_threads = F.col("n_threads")
    size_stats = create_snapshot(
        thread_sizes(comments, keywords),
        match_rate=F.sum("n_matches") / F.sum(size * n_threads),
    )
    expected_share = 1 - F.pow(1 - F.lit(size_stats.measures["match_rate"]), size)
    size_bucket = F.pow(2, F.length(F.bin(size)) - 1).cast("long")
    return size_stats.rows.groupBy(size_bucket.alias("size_from")).agg(
        F.sum(n_threads).alias("n_threads"),
        F.sum("n_with_match").alias("n_with_match"),
        (F.sum("n_with_match") / F.sum(n_threads)).alias("share"),
        (F.sum(expected_share * n_threads) / F.sum(n_threads)).alias("chance_share"),
    )


def odds_by_thread_size(
    comments: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Fit a logistic regression predicting whether a thread has a match from its log size.

    The fit is null if a size threshold separates threads with a match from those without, because
    the likelihood then has no unique finite maximum.
    """
    size, n_pos = F.col("size"), F.col("n_with_match")
    pos_size = F.when(n_pos > 0, size)
    neg_size = F.when(n_pos < F.col("n_threads"), size)
    classes_overlap = (F.min(pos_size) < F.max(neg_size)) & (
        F.min(neg_size) < F.max(pos_size)
    )
    size_stats = create_snapshot(
        thread_sizes(comments, keywords).drop("n_matches"), overlap=classes_overlap
    )
    coefficients = (
        _fit_log_odds(size_stats.rows)
        if size_stats.measures["overlap"]
        else (None, None)
    )
    intercept, slope = (F.lit(value).cast("double") for value in coefficients)
    probability = 1 / (1 + F.exp(-(intercept + slope * F.ln(size))))
    return size_stats.rows.withColumns(
        {"probability": probability, "intercept": intercept, "slope": slope}
    )


def _fit_log_odds(size_stats: DataFrame) -> list[float]:
    """Fit the intercept and slope using Newton's method with step halving.

    A few very large threads can make undamped solvers, such as Spark's binomial regression,
    diverge, and Spark's line-search solver stops at about seven digits of precision.
    """
    coefficients = np.zeros(2)
    step = np.zeros(2)
    best_loss = math.inf
    for _ in range(_MAX_NEWTON_STEPS):
        loss, neg_gradient, hessian = _log_loss(
            size_stats, *(coefficients + step).tolist()
        )
        if loss > best_loss * (1 + _TOLERANCE):
            step /= 2
            continue
        coefficients = coefficients + step
        best_loss = loss
        step = np.linalg.solve(hessian, neg_gradient)
        if np.abs(step).max() < _TOLERANCE:
            return (coefficients + step).tolist()
    raise ArithmeticError("the logistic fit did not converge")


def _log_loss(size_stats: DataFrame, intercept: float, slope: float) -> Row:
    """Compute the log loss over all threads, its negative gradient and its Hessian."""
    features = [F.lit(1.0), F.ln("size")]
    log_odds = intercept + slope * F.ln("size")
    shared_loss = F.log1p(F.exp(-F.abs(log_odds)))
    pos_loss = shared_loss + F.greatest(-log_odds, F.lit(0.0))
    neg_loss = shared_loss + F.greatest(log_odds, F.lit(0.0))
    n_pos = F.col("n_with_match")
    n_neg = F.col("n_threads") - F.col("n_with_match")
    residual = n_pos * F.exp(-neg_loss) - n_neg * F.exp(-pos_loss)
    variance = F.col("n_threads") * F.exp(-pos_loss - neg_loss)
    return size_stats.agg(
        F.sum(n_pos * pos_loss + n_neg * neg_loss),
        F.array(*[F.sum(residual * x) for x in features]),
        F.array(
            *[F.array(*[F.sum(variance * x * y) for y in features]) for x in features]
        ),
    ).first()


def _flag_thread_comments(
    comments: DataFrame, keywords: Sequence[str], *columns: str
) -> DataFrame:
    return flag_keyword_comments(comments, keywords, "link_id", *columns).filter(
        F.isnotnull("link_id")
    )
