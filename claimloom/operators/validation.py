"""Validate Bronze rows before they reach Silver and suggest repairs for unparseable values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from claimloom.feeds import Feed
from claimloom.functions.nested import (
    extract_amount,
    extract_date,
    resolve_field,
    extract_text,
)
from claimloom.functions.values import (
    base_name,
    is_full_match,
    parse_amount,
    parse_date,
    to_utc_date,
)
from claimloom.lineage import FILE_NAME, INGESTED_AT
from claimloom.operators.harmonize import union_all

PARSE_ERROR_CODES = ("bad_date", "bad_amount")

# Regex replacements that normalize other date formats to yyyy-MM-dd: MM/dd/yyyy, yyyyMMdd and dates with a time.
DATE_FORMAT_REWRITES = {
    "([0-9]{2})/([0-9]{2})/([0-9]{4})": "$3-$1-$2",
    "([0-9]{4})([0-9]{2})([0-9]{2})": "$1-$2-$3",
    "([0-9-]{10})[ T][0-9:]+": "$1",
}
# Matches an amount with an optional dollar sign and optional thousands separators.
FORMATTED_AMOUNT_PATTERN = r"-?\$?(?:[0-9]{1,3}(?:,[0-9]{3}){1,5}|[0-9]+)(?:\.[0-9]+)?"


def claim_findings(bronze: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return one finding per Bronze row and failed check, including the raw value of any unparseable string.

    A value is 'missing' if it is null and 'bad' if it is present but unparseable. Valid rows produce no findings.
    """
    claims = union_all(_select_raw_and_parsed(df, feed) for feed, df in bronze.items())
    date_is_null = F.isnull("date")
    amount_is_null = F.isnull("amount")
    null_string = F.lit(None).cast("string")
    checks = {
        "missing_claim_id": (F.isnull("claim_id"), null_string),
        "missing_patient_id": (F.isnull("patient_id"), null_string),
        "missing_date": (date_is_null & F.isnull("date_text"), null_string),
        "bad_date": (date_is_null & F.isnotnull("date_text"), F.col("date_text")),
        "missing_amount": (~F.col("amount_sent"), null_string),
        "bad_amount": (amount_is_null & F.col("amount_sent"), F.col("amount_text")),
        "negative_amount": (F.col("amount") < 0, null_string),
    }
    check_results = F.array(
        *(
            F.struct(
                F.when(condition, name).alias("problem"), raw_text.alias("bad_text")
            )
            for name, (condition, raw_text) in checks.items()
        )
    )
    # Most rows are valid, so filter them out before exploding the check results.
    invalid_claims = claims.filter(
        F.isnull("claim_id")
        | F.isnull("patient_id")
        | date_is_null
        | ~(F.col("amount") >= 0).eqNullSafe(True)
    )
    return invalid_claims.select(
        "feed", "file_name", "claim_id", F.inline(check_results)
    ).filter(F.isnotnull("problem"))


def find_repairable_values(findings: DataFrame) -> DataFrame:
    """Return findings whose date or amount is in a recognized alternative format, adding ``repaired_text``.

    Repairs are only suggestions and are never applied to Silver. A sender confirms one by submitting a correction.
    """
    text = date_text = F.trim("bad_text")
    for pattern, replacement in DATE_FORMAT_REWRITES.items():
        date_text = F.regexp_replace(date_text, rf"\A{pattern}\z", replacement)
    amount_text = F.when(
        is_full_match(text, FORMATTED_AMOUNT_PATTERN), F.translate(text, "$,", "")
    )
    is_date = F.col("problem") == "bad_date"
    candidates = findings.filter(F.isnotnull("bad_text")).withColumn(
        "repaired_text", F.when(is_date, date_text).otherwise(amount_text)
    )
    is_parseable = F.when(is_date, parse_date("repaired_text").isNotNull())
    return candidates.filter(
        is_parseable.otherwise(parse_amount("repaired_text").isNotNull())
    )


def _select_raw_and_parsed(df: DataFrame, feed: Feed) -> DataFrame:
    fields = feed.claims
    null_string = F.lit(None).cast("string")
    amount, amount_type = resolve_field(df, fields.amount)
    return df.select(
        F.lit(feed.name).alias("feed"),
        base_name(FILE_NAME).alias("file_name"),
        extract_text(df, fields.claim_id).alias("claim_id"),
        extract_text(df, fields.patient_id).alias("patient_id"),
        (
            extract_text(df, fields.service_date)
            if fields.service_date
            else null_string
        ).alias("date_text"),
        (
            extract_date(df, fields.service_date)
            if fields.service_date
            else to_utc_date(INGESTED_AT)
        ).alias("date"),
        amount.isNotNull().alias("amount_sent"),
        (amount if isinstance(amount_type, StringType) else null_string).alias(
            "amount_text"
        ),
        extract_amount(df, fields.amount).alias("amount"),
    )
