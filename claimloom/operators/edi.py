"""Flatten nested EDI-837 claims and analyze their service lines, totals and procedures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from claimloom.functions.json_text import (
    DUPLICATE_KEY_SETTINGS,
    read_json_object,
    unwrap_numbers,
    wrap_numbers,
)
from claimloom.functions.money import HALF_CENT
from claimloom.functions.nested import (
    extract_amount,
    extract_json,
    extract_text,
    extract_value,
)
from claimloom.functions.values import base_name, finite_or_null
from claimloom.lineage import FILE_NAME, INGESTED_AT
from claimloom.operators.merge import newest
from claimloom.session import with_settings

SERVICE_LINE = StructType(
    [
        StructField("line_number", LongType()),
        StructField("procedure_code", StringType()),
        StructField("unit_price", DoubleType()),
    ]
)

# The claim fields used by extract_edi_json_fields, read as strings or variants to preserve their raw values.
_SUMMARY_SCHEMA = """
    billing_provider struct<organization_name: string>,
    subscriber struct<member_id: string>,
    claim_information struct<
        claim_id: string, total_claim_charge_amount: string, diagnosis_codes: variant, service_lines: variant>
"""


def flatten_edi(bronze: DataFrame) -> DataFrame:
    """Flatten typed or untyped Bronze EDI claims to a fixed schema without exploding arrays."""
    return bronze.select(
        base_name(FILE_NAME).alias("file_name"),
        extract_text(bronze, "transaction_type").alias("transaction_type"),
        extract_text(bronze, "billing_provider.npi").alias("npi"),
        extract_text(bronze, "billing_provider.organization_name").alias(
            "organization_name"
        ),
        extract_text(bronze, "subscriber.member_id").alias("member_id"),
        extract_text(bronze, "subscriber.patient_id").alias("patient_id"),
        extract_text(bronze, "claim_information.claim_id").alias("claim_id"),
        extract_amount(bronze, "claim_information.total_claim_charge_amount").alias(
            "total_claim_charge_amount"
        ),
        extract_value(
            bronze, "claim_information.diagnosis_codes", ArrayType(StringType())
        ).alias("diagnosis_codes"),
        extract_value(
            bronze, "claim_information.service_lines", ArrayType(SERVICE_LINE)
        ).alias("service_lines"),
        extract_text(bronze, "claim_information.place_of_service").alias(
            "place_of_service"
        ),
        extract_value(bronze, "envelope.sequence", LongType()).alias(
            "envelope_sequence"
        ),
        INGESTED_AT,
    )


def get_latest_edi_claims(edi: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    """Return the latest flattened claim per non-null ID, using Silver's version order and including ``extra_cols``."""
    order_by = [INGESTED_AT, "file_name", "patient_id", "total_claim_charge_amount"]
    return newest(
        edi.filter(F.isnotnull("claim_id")).select("claim_id", *order_by, *extra_cols),
        ["claim_id"],
        order_by,
    )


def extract_edi_json_fields(bronze: DataFrame) -> DataFrame:
    """Extract each claim's ID, member, provider and amount, plus its diagnoses and service lines as JSON strings."""
    return with_settings(bronze, DUPLICATE_KEY_SETTINGS).select(
        extract_text(bronze, "claim_information.claim_id").alias("claim_id"),
        extract_text(bronze, "subscriber.member_id").alias("member_id"),
        extract_text(bronze, "billing_provider.organization_name").alias("provider"),
        extract_amount(bronze, "claim_information.total_claim_charge_amount").alias(
            "total_amount"
        ),
        extract_json(bronze, "claim_information", "diagnosis_codes").alias("diagnoses"),
        extract_json(bronze, "claim_information", "service_lines").alias(
            "service_lines"
        ),
        INGESTED_AT,
    )


def extract_edi_json_fields_from_lines(raw_lines: DataFrame) -> DataFrame:
    """Apply ``extract_edi_json_fields`` to raw JSON lines with a ``landed_at`` column, dropping malformed lines."""
    parsed_claim = read_json_object(
        wrap_numbers("line_text"), StructType.fromDDL(_SUMMARY_SCHEMA)
    )
    # Avoid filtering on the parsed claim: predicate pushdown would repeat the JSON parsing.
    claims = raw_lines.select(
        F.inline(F.array_compact(F.array(parsed_claim))),
        F.col("landed_at").alias(INGESTED_AT),
    )
    for parent_field in StructType.fromDDL(_SUMMARY_SCHEMA):
        for name in (
            field.name
            for field in parent_field.dataType
            if field.dataType == StringType()
        ):
            struct_col = F.col(parent_field.name)
            claims = claims.withColumn(
                parent_field.name,
                struct_col.withField(name, unwrap_numbers(struct_col[name])),
            )
    return extract_edi_json_fields(claims)


def edi_file_totals(edi: DataFrame) -> DataFrame:
    """Count rows, distinct claims and service lines per file of flattened claims, for load reconciliation."""
    return edi.groupBy("file_name").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("claim_id").alias("claim_id_count"),
        F.sum(F.zeroifnull(F.array_size("service_lines"))).alias("service_line_count"),
    )


def service_lines(edi: DataFrame) -> DataFrame:
    """Explode flattened claims to one row per service line, dropping null entries without renumbering the rest."""
    lines = edi.select(
        "*", F.posexplode("service_lines").alias("place", "line")
    ).filter(F.isnotnull("line"))
    position = (F.col("place") + 1).alias("line_position")
    return lines.select(
        "claim_id", "patient_id", "npi", position, "line.*", "file_name"
    )


def with_line_totals(edi: DataFrame) -> DataFrame:
    """Add ``line_count`` and ``line_total`` (the sum of finite prices). Both are 0 for a claim with no lines."""
    prices = F.col("service_lines.unit_price")
    line_total = F.aggregate(
        prices,
        F.lit(0.0),
        lambda total, price: total + F.coalesce(finite_or_null(price), F.lit(0.0)),
    )
    line_count = F.array_size(F.array_compact("service_lines"))
    return edi.withColumns(
        {"line_count": F.zeroifnull(line_count), "line_total": F.zeroifnull(line_total)}
    )


def find_total_mismatches(edi: DataFrame) -> DataFrame:
    """Return flattened claims whose stated total differs from the sum of their lines by more than half a cent."""
    totals = with_line_totals(edi).select(
        "claim_id",
        "npi",
        "file_name",
        F.col("total_claim_charge_amount").alias("claim_total"),
        "line_count",
        "line_total",
        (F.col("total_claim_charge_amount") - F.col("line_total")).alias("difference"),
    )
    return totals.filter(F.abs("difference") > HALF_CENT)


def provider_top_procedures(edi: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each provider's ``top_n`` procedures by claim count, with the share of its claims that include each."""
    # A null sentinel means "any procedure", so the same aggregation also counts each provider's claims.
    any_procedure = F.lit(None).cast("string")
    claim_procedures = (
        edi.select(
            "npi",
            "claim_id",
            F.array_compact(F.array_distinct("service_lines.procedure_code")).alias(
                "codes"
            ),
        )
        .filter(
            F.isnotnull("npi") & F.isnotnull("claim_id") & (F.array_size("codes") > 0)
        )
        .select(
            "npi",
            "claim_id",
            F.explode(F.array_append("codes", any_procedure)).alias("procedure_code"),
        )
    )
    counts = (
        claim_procedures.distinct()
        .groupBy("npi", "procedure_code")
        .agg(F.count("*").alias("claim_count"))
    )
    # The sentinel has the highest count, so it gets rank 0. Each task keeps only its local top rows before the shuffle.
    rank_window = Window.partitionBy("npi").orderBy(
        F.desc("claim_count"), F.asc_nulls_first("procedure_code")
    )
    top_procedures = counts.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n + 1)
    return top_procedures.select(
        "npi",
        (F.col("place") - 1).alias("procedure_rank"),
        "procedure_code",
        "claim_count",
        (
            F.col("claim_count") / F.max("claim_count").over(Window.partitionBy("npi"))
        ).alias("claim_share"),
    ).filter(F.col("procedure_rank") > 0)
