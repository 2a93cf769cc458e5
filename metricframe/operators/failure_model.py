"""Estimate the probability that a delivery fails, either because the agent is down or because it rejects the payload.

The model is a table of `feature`, `key` and `rate`, learned from counts alone. A host's rate is its
observed failure rate, shrunk towards the overall rate according to how similar the hosts are (beta-binomial,
by the method of moments). A payload class's rate is the fraction of otherwise successful attempts that it
causes to fail, and is kept only if statistically significant.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricframe.operators.rows import union_all
from metricframe.operators.skew import LookupTable
from metricframe.sources.scratch import materialize

MAX_PRIOR_ATTEMPTS = 2.0
SIGNIFICANCE_SIGMAS = 3


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Return each payload's `payload_class`: `missing`, `cut_off` (truncated), or the order of magnitude of its size."""
    return payloads.selectExpr(
        "payload_id",
        r"""CASE WHEN body IS NULL THEN 'missing'
                 WHEN body != '' AND right(rtrim(' \t\n\r', body), 1) NOT IN (']', '}') THEN 'cut_off'
                 ELSE concat('size_1e', length(string(octet_length(body))) - 1) END AS payload_class""",
    ).distinct()


def train(attempts: DataFrame) -> DataFrame:
    """Fit the model on attempts with `host`, `payload_class` and `failed` columns."""
    host_class_counts = materialize(
        attempts.groupBy("host", "payload_class").agg(
            F.expr("count(*) AS n"), F.expr("count_if(failed) AS f")
        )
    )
    host_counts = host_class_counts.groupBy("host").agg(
        F.expr("sum(n) AS n"), F.expr("sum(f) AS f")
    )
    overall_rate, prior_strength = _fit_prior(host_counts)
    host_rates = host_counts.selectExpr(
        "host",
        f"(f + {prior_strength * overall_rate!r}D) / (n + {prior_strength!r}D) AS rate",
    )
    class_rates = (
        host_class_counts.join(host_rates, "host")
        .groupBy("payload_class")
        .agg(
            F.expr("double(sum(CAST(f - n * rate AS decimal(28, 9)))) AS excess"),
            F.expr("double(sum(CAST(n * (1 - rate) AS decimal(28, 9)))) AS at_risk"),
            F.expr(
                "double(sum(CAST(n * rate * (1 - rate) AS decimal(28, 9)))) AS variance"
            ),
        )
        .filter(
            f"payload_class IS NOT NULL AND excess > 1 + {SIGNIFICANCE_SIGMAS} * sqrt(variance)"
        )
    )
    return union_all(
        [
            host_counts.selectExpr(
                "'overall' AS feature",
                "'' AS key",
                "coalesce(sum(f) / sum(n), 0) AS rate",
            ),
            host_rates.selectExpr("'host' AS feature", "host AS key", "rate"),
            class_rates.selectExpr(
                "'payload_class' AS feature",
                "payload_class AS key",
                "excess / (at_risk + 1) AS rate",
            ),
        ]
    )


def score(attempts: DataFrame, model: DataFrame) -> DataFrame:
    """Add the failure probability `p_fail`. Unseen hosts default to the overall rate, and unseen payload classes to 0."""
    overall_rate = model.filter("feature = 'overall'").first().rate
    for feature in ("host", "payload_class"):
        rates = model.filter(F.col("feature") == feature).selectExpr(
            f"key AS {feature}", f"rate AS {feature}_rate"
        )
        attempts = LookupTable(rates, [feature]).attach(attempts, how="left")
    p_success = f"(1 - coalesce(host_rate, {overall_rate!r}D)) * (1 - coalesce(payload_class_rate, 0))"
    return attempts.withColumn("p_fail", F.expr(f"1 - {p_success}")).drop(
        "host_rate", "payload_class_rate"
    )


def _fit_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Return the overall failure rate and the prior's strength, as a pseudo-count of attempts per host."""
    n_attempts, n_failures, n_hosts, within_sum_of_squares = host_counts.selectExpr(
        "sum(n)",
        "sum(f)",
        "count(*)",
        "double(sum(CAST(f * (1 - f / n) AS decimal(28, 9))))",
    ).first()
    if not n_attempts or n_failures in (0, n_attempts) or n_attempts == n_hosts:
        return (n_failures / n_attempts if n_attempts else 0.0), 0.0
    overall_rate = n_failures / n_attempts
    within_variance = within_sum_of_squares / (n_attempts - n_hosts)
    between_variance = overall_rate * (1 - overall_rate) - within_variance
    return overall_rate, (
        min(MAX_PRIOR_ATTEMPTS, within_variance / between_variance)
        if between_variance > 0
        else MAX_PRIOR_ATTEMPTS
    )
