"""Anomaly scoring to prioritize EDI claims for review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.values import finite_or_null, normalize_code, normalize_npi
from claimloom.operators.edi import get_latest_edi_claims, with_line_totals
from claimloom.operators.skew import LookupTable
from claimloom.session import materialize, materialize_and_measure

# Pseudo-counts that smooth a provider's code frequencies and prices towards the peer baseline.
PRIOR_CODES = 100.0
PRIOR_PRICES = 5.0
# Lower bound on the log-price spread, which applies even when all providers charge the same.
MIN_PRICE_SPREAD = 0.05
# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349

_CLAIM_SIGNALS = ("total_gap", "total_size", "repeated_lines")
SIGNALS = (
    "diagnosis_surprise",
    "procedure_surprise",
    "peer_price_gap",
    "provider_price_gap",
    *_CLAIM_SIGNALS,
)
_ITEM_KINDS = ("diagnosis", "procedure")


def score_claim_anomalies(edi: DataFrame) -> DataFrame:
    """Score the latest version of each flattened EDI claim on seven signals. The first four are maxima over its items.

    - ``diagnosis_surprise``, ``procedure_surprise``: negative log probability that this provider bills the code,
      estimated from its other items and smoothed towards the frequency across all providers.
    - ``peer_price_gap``: distance of a price from the procedure's median, in robust standard deviations.
    - ``provider_price_gap``: the same distance, adjusted for this provider's average markup.
    - ``total_gap``: absolute log ratio of the claim's stated total to the sum of its line prices.
    - ``total_size``: log of the larger of those two totals.
    - ``repeated_lines``: log of the average number of lines per distinct procedure.

    Amounts use log1p so that zero is valid. Lines without a code share one placeholder code.

    ``anomaly_score`` is the L2 norm of the signals' positive z-scores, and ``main_reason`` names the signal with the
    largest one. A signal is null when the claim lacks the data to compute it.
    """
    claims = get_latest_edi_claims(edi, ["npi", "diagnosis_codes", "service_lines"])
    items = _with_signals(materialize(_explode_items(claims)))
    claim_signals, metrics = materialize_and_measure(
        items.groupBy("claim_id", "npi").agg(
            *(
                F.max(_value_for_kind(kind, "surprise")).alias(f"{kind}_surprise")
                for kind in _ITEM_KINDS
            ),
            *(
                F.max(signal).alias(signal)
                for signal in SIGNALS
                if not signal.endswith("_surprise")
            ),
        ),
        **{f"{signal}_mean": F.zeroifnull(F.avg(signal)) for signal in SIGNALS},
        **{
            f"{signal}_spread": F.greatest(F.stddev_pop(signal), F.lit(1e-6))
            for signal in SIGNALS
        },
    )

    def clipped_z_score(signal: str) -> Column:
        return F.greatest(
            (F.col(signal) - metrics[f"{signal}_mean"]) / metrics[f"{signal}_spread"],
            F.lit(0.0),
        )

    top_signal = F.greatest(
        *(
            F.struct(
                clipped_z_score(signal).alias("excess"), F.lit(signal).alias("sign")
            )
            for signal in SIGNALS
        )
    )
    return claim_signals.withColumns(
        {
            "anomaly_score": F.sqrt(
                sum(clipped_z_score(signal) ** 2 for signal in SIGNALS)
            ),
            "main_reason": F.when(top_signal["excess"] > 0, top_signal["sign"]),
        }
    )


def _value_for_kind(kind: str, column_name: str) -> Column:
    return F.when(F.col("kind") == kind, F.col(column_name))


def _explode_items(claims: DataFrame) -> DataFrame:
    """Explode claims to one row per diagnosis or service line. A claim with neither keeps one row with a null item."""

    def build_item(kind: str, code: Column, price: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            code.alias("code"),
            price.cast("double").alias("price"),
        )

    diagnoses = F.transform(
        "diagnosis_codes", lambda code: build_item("diagnosis", code, F.lit(None))
    )
    lines = F.array_compact("service_lines")
    procedures = F.transform(
        lines,
        lambda line: build_item("procedure", line.procedure_code, line.unit_price),
    )
    items = F.flatten(F.array_compact(F.array(diagnoses, procedures)))
    # Normalize identifiers and use absolute amounts so that formatting errors and refunds are not scored as anomalies.
    provider = F.coalesce(normalize_npi("npi"), F.lit(""))
    log_total, log_line_total = (
        F.log1p(F.abs(finite_or_null(name)))
        for name in ("total_claim_charge_amount", "line_total")
    )
    codes = F.array_distinct(
        F.transform(lines, lambda line: normalize_code(line.procedure_code))
    )
    signals = (
        F.abs(log_total - log_line_total),
        F.greatest(log_total, log_line_total),
        F.log(F.try_divide("line_count", F.array_size(codes))),
    )
    claims = with_line_totals(claims).withColumns(
        {"provider": provider, **dict(zip(_CLAIM_SIGNALS, signals))}
    )
    claim_columns = ["claim_id", "npi", "provider", *_CLAIM_SIGNALS]
    code = F.coalesce(
        F.nullif(normalize_code("code"), F.lit("")),
        F.when(F.col("kind") == "procedure", ""),
    )
    return claims.select(*claim_columns, F.inline_outer(items)).select(
        *claim_columns,
        "kind",
        code.alias("code"),
        F.log1p(F.abs(finite_or_null("price"))).alias("log_price"),
    )


def _compute_peer_baselines(items: DataFrame) -> LookupTable:
    """Compute each code's count and log-price median and spread across providers, with totals per kind as measures."""
    quartiles = F.percentile_approx("log_price", [0.25, 0.5, 0.75], 1000)
    robust_stddev = (quartiles[2] - quartiles[0]) / _NORMAL_IQR
    baselines = items.groupBy("kind", "code").agg(
        F.count("*").alias("peer_uses"),
        quartiles[1].alias("median_price"),
        F.greatest(robust_stddev, F.lit(MIN_PRICE_SPREAD)).alias("price_spread"),
    )
    counts_by_kind = {
        kind: F.zeroifnull(F.sum(_value_for_kind(kind, "peer_uses")))
        for kind in _ITEM_KINDS
    }
    return LookupTable(baselines, ["kind", "code"], **counts_by_kind)


def _with_signals(items: DataFrame) -> DataFrame:
    """Add item-level signals, using leave-one-out provider statistics so that an outlier cannot mask itself."""
    coded_items = items.filter(F.isnotnull("code"))
    peer_baselines = _compute_peer_baselines(coded_items)
    markup = F.col("log_price") - F.col("median_price")
    aggregates = {
        "uses": F.count("*"),
        "prices": F.count(markup),
        "markups": F.sum(markup),
    }
    keys = ["provider", "kind", "code"]
    code_stats = LookupTable(
        peer_baselines.onto(coded_items)
        .groupBy(keys)
        .agg(*(expr.alias(name) for name, expr in aggregates.items())),
        keys,
    )
    totals = code_stats.table.groupBy("provider", "kind").agg(
        *(F.sum(name).alias(f"all_{name}") for name in aggregates)
    )
    provider_totals = LookupTable(totals, ["provider", "kind"])

    kind_count = F.coalesce(
        *(
            F.when(F.col("kind") == kind, peer_baselines.measures[kind])
            for kind in _ITEM_KINDS
        )
    )
    peer_frequency = F.try_divide("peer_uses", kind_count)
    probability = (F.col("uses") - 1 + PRIOR_CODES * peer_frequency) / (
        F.col("all_uses") - 1 + PRIOR_CODES
    )
    expected_markup = (F.col("all_markups") - markup) / (
        F.col("all_prices") - 1 + PRIOR_PRICES
    )
    return provider_totals.onto(
        peer_baselines.onto(code_stats.onto(items))
    ).withColumns(
        {
            "surprise": -F.log(probability),
            "peer_price_gap": F.abs(markup) / F.col("price_spread"),
            "provider_price_gap": F.abs(markup - expected_markup)
            / F.col("price_spread"),
        }
    )
