"""Queries over unparsed CSV and JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.feeds import CLINIC_CSV_FEED, EDI_FEED
from claimloom.operators import edi
from claimloom.plans import quality, schemas
from claimloom.queries import sql_parts as sql
from claimloom.sources import extracts
from claimloom.sources.lakehouse import Lakehouse


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.read_extract(spark, data_dir, extracts.CLINIC_LINES).filter(
        F.col("file_name").endswith(".csv")
    )


def _read_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.read_extract(spark, data_dir, extracts.EDI_LINES)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and store the clinic CSV feed's schema, using the narrowest lossless type for each column."""
    return schemas.learn_csv_schema(
        Lakehouse.scratch(spark), CLINIC_CSV_FEED, _read_csv_lines(spark, data_dir)
    )


CSV_SCHEMA_SQL = f"""
WITH {sql.CSV_RECORDS},
names AS (SELECT DISTINCT file_name, unnest(header) AS column_name FROM csv_headers),
cells AS (
    SELECT names.file_name, column_name, nullif(fields[list_position(header, column_name)], '') AS value
    FROM names LEFT JOIN csv_records ON names.file_name = csv_records.file_name AND NOT broken
)
SELECT column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN count(value) = count(TRY_CAST(value AS BIGINT)) FILTER (regexp_full_match(value, '[+-]?[0-9]+'))
                THEN 'bigint'
            WHEN count(value) = count({sql.parse_amount("value")}) FILTER (value NOT LIKE '% %') THEN 'double'
            WHEN count(value) = count({sql.parse_date("value")}) THEN 'date'
            ELSE 'string' END AS data_type,
       count(DISTINCT file_name) AS file_count, count(value) AS value_count
FROM cells GROUP BY column_name
"""


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and store the EDI feed's nested schema, and report when each field first appeared."""
    return schemas.learn_json_schema(
        Lakehouse.scratch(spark), EDI_FEED, _read_json_lines(spark, data_dir)
    )


JSON_SCHEMA_SQL = rf"""
WITH {sql.JSON_LINES}
SELECT regexp_replace(node.fullkey[3:], '\[[0-9]+\]', '[]', 'g') AS field_path,
       CASE WHEN bool_and(node.type IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(node.type = 'BOOLEAN') THEN 'boolean'
            ELSE 'string' END AS data_type,
       count(*) AS value_count, min({sql.LANDED_AT_UTC}) AS first_seen_at
FROM json_lines, json_tree(document) AS node
WHERE node.type NOT IN ('OBJECT', 'ARRAY', 'NULL')
GROUP BY field_path
"""


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV and JSON lines with their file names and line numbers so senders can fix them."""
    lines_by_feed = {
        CLINIC_CSV_FEED: _read_csv_lines(spark, data_dir),
        EDI_FEED: _read_json_lines(spark, data_dir),
    }
    return quality.quarantine_malformed_lines(Lakehouse.scratch(spark), lines_by_feed)


MALFORMED_LINES_SQL = f"""
WITH {sql.CSV_RECORDS}, {sql.JSON_LINES}
SELECT 'clinic_csv' AS feed, file_name, line_no, line_text FROM csv_records WHERE broken
UNION ALL
SELECT 'edi_837', file_name, line_no, line_text FROM json_lines WHERE document IS NULL
"""


def edi_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract claim, member, provider and amount fields from raw EDI JSON without exploding arrays."""
    return edi.extract_edi_json_fields_from_lines(_read_json_lines(spark, data_dir))


EDI_JSON_FIELDS_SQL = f"""
WITH {sql.JSON_LINES}
SELECT document ->> '$.claim_information.claim_id' AS claim_id,
       document ->> '$.subscriber.member_id' AS member_id,
       document ->> '$.billing_provider.organization_name' AS provider,
       {sql.parse_amount("(document ->> '$.claim_information.total_claim_charge_amount')")} AS total_amount,
       document ->> '$.claim_information.diagnosis_codes' AS diagnoses,
       document ->> '$.claim_information.service_lines' AS service_lines,
       {sql.LANDED_AT_UTC} AS _ingested_at
FROM json_lines WHERE document IS NOT NULL
"""
