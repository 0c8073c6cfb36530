"""Data quality jobs: audit the lakehouse after a run and persist findings to report back to senders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.feeds import Feed
from claimloom.operators import audit
from claimloom.operators.csv_lines import find_malformed_csv_lines
from claimloom.operators.harmonize import CLAIM_KEY, union_all
from claimloom.operators.json_lines import find_malformed_json_lines
from claimloom.operators.validation import PARSE_ERROR_CODES, claim_findings
from claimloom.sources.bronze import BronzeTable
from claimloom.sources.catalog import refresh_catalog_entries
from claimloom.sources.lakehouse import Lakehouse


class UnparseableValueError(ValueError):
    """Raised when Bronze contains a non-null date or amount that cannot be parsed."""


def audit_lakehouse(lake: Lakehouse) -> dict[str, DataFrame]:
    """Return post-run audit results keyed by title: table row counts, Bronze load history and Silver checks."""
    table_dfs = lake.read_all()
    checks = {"Rows per table": audit.count_rows(table_dfs)} if table_dfs else {}
    for name, table in lake.tables().items():
        if isinstance(table, BronzeTable):
            checks[f"Loads of {name}"] = audit.load_history(table_dfs[name])
    if (silver := table_dfs.get(lake.silver.folder.name)) is not None:
        checks["Silver by source"] = audit.source_totals(silver)
        checks["Keys stored more than once"] = audit.find_duplicate_keys(
            silver, CLAIM_KEY
        )
        checks["Some Silver rows"] = audit.preview(silver)
    return checks


def validate_claims(
    lake: Lakehouse, bronze: Mapping[Feed, DataFrame], *, strict: bool = False
) -> DataFrame:
    """Save and return the findings for Bronze rows. If ``strict``, raise after saving on any parse error."""
    lake.claim_findings.replace(claim_findings(bronze))
    refresh_catalog_entries(lake.claim_findings)
    findings = lake.claim_findings.read()
    if strict and (
        first_error := findings.filter(
            F.col("problem").isin(*PARSE_ERROR_CODES)
        ).first()
    ):
        raise UnparseableValueError(
            f"{first_error.problem} in claim {first_error.claim_id!r} of {first_error.file_name}; "
            f"all findings are in {lake.claim_findings.current().path}."
        )
    return findings


def quarantine_malformed_lines(
    lake: Lakehouse, lines_by_feed: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Save and return the malformed lines of text feeds, given rows of ``(file_name, line_no, line_text)``."""

    def find_malformed_lines(feed: Feed, df: DataFrame) -> DataFrame:
        malformed_df = (
            find_malformed_csv_lines(df, feed.dialect)
            if feed.format == "csv"
            else find_malformed_json_lines(df)
        )
        return malformed_df.select(
            F.lit(feed.name).alias("feed"), "file_name", "line_no", "line_text"
        )

    lake.malformed_lines.replace(
        union_all(find_malformed_lines(feed, df) for feed, df in lines_by_feed.items())
    )
    refresh_catalog_entries(lake.malformed_lines)
    return lake.malformed_lines.read()
