"""Source feed definitions. To onboard a new source, define another ``Feed``."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import astuple, dataclass, field, replace

FORMATS = ("csv", "parquet", "json")
# Lowercase Spark reader option names, in CsvDialect field order.
_DIALECT_OPTIONS = (
    "sep",
    "quote",
    "escape",
    "header",
    "comment",
    "nullvalue",
    "ignoreleadingwhitespace",
    "ignoretrailingwhitespace",
)
_LINE_OPTIONS = ("encoding", "linesep", "multiline")
# Supported options for text feeds. Any other option is rejected rather than ignored.
TEXT_OPTIONS = {"csv": (*_DIALECT_OPTIONS, *_LINE_OPTIONS), "json": _LINE_OPTIONS}
_OPTION_ALIASES = {
    "delimiter": "sep",
    "charset": "encoding",
    "infercolumntypes": "inferschema",
}
ENCODINGS = ("UTF-8", "ISO-8859-1", "US-ASCII")

SOURCE_FORMAT = "_source_format"


@dataclass(frozen=True)
class ClaimFields:
    """Mapping of claim fields to dotted paths in a feed's records.

    If ``service_date`` is None, each record's UTC ingestion date is used instead.
    """

    source_system: str
    claim_id: str
    patient_id: str
    service_date: str | None
    amount: str


@dataclass(frozen=True)
class CsvDialect:
    """CSV format settings for a source. Defaults to RFC 4180, where a quote is escaped by doubling it."""

    separator: str = ","
    quote: str = '"'
    escape: str = '"'
    has_header: bool = True
    # Optional prefix that marks comment lines to skip.
    comment: str = ""
    # String that represents null, in addition to an empty field.
    null_text: str = ""
    trims_leading: bool = False
    trims_trailing: bool = False

    def as_options(self) -> dict[str, str | bool]:
        """Return the dialect as Spark CSV reader options."""
        options = dict(zip(_DIALECT_OPTIONS, astuple(self)))
        return {name: value for name, value in options.items() if value != ""}


@dataclass(frozen=True)
class Feed:
    """Configuration for one type of source file and its target Bronze table.

    Attributes:
        name: Identifier used to tag the feed's rows and track its load progress.
        folder: Source directory, relative to the landing zone. Read recursively.
        format: 'csv', 'parquet' or 'json'. By default, CSV has a header and JSON has one object per line.
        table: Target Bronze table. Multiple feeds may share one.
        claims: Field mapping from source records to Silver.
        pattern: Case-sensitive glob matching the feed's file names.
        options: Case-insensitive Spark reader options: any for Parquet, those in ``TEXT_OPTIONS`` for CSV and JSON.
            ``pathGlobFilter`` and ``inferSchema`` override ``pattern`` and ``typed``.
        typed: Whether to infer column types. If False, all columns are strings, with nested values as JSON.
            In CSV and JSON feeds, claim and patient IDs are always strings.
        schema_hints: DDL for initial column types, which inference may widen but never narrows.
        tags: Constant string columns added to every row.
        max_files_per_batch: Maximum files per batch, which also limits the file metadata each batch broadcasts.
    """

    name: str
    folder: str
    format: str
    table: str
    claims: ClaimFields
    pattern: str = "*"
    options: Mapping[str, str] = field(default_factory=dict, hash=False)
    typed: bool = True
    schema_hints: str = ""
    tags: Mapping[str, str] = field(default_factory=dict, hash=False)
    max_files_per_batch: int = 10_000

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"Feed {self.name!r} has format {self.format!r}; use one of {FORMATS}."
            )
        options = {
            _OPTION_ALIASES.get(name.lower(), name.lower()): value
            for name, value in self.options.items()
        }
        object.__setattr__(self, "pattern", options.pop("pathglobfilter", self.pattern))
        object.__setattr__(
            self, "typed", _is_true(options.pop("inferschema", self.typed))
        )
        if "sep" in options:
            options["sep"] = options["sep"].replace(r"\t", "\t")
        object.__setattr__(self, "options", options)
        if unsupported := sorted(
            set(options) - set(TEXT_OPTIONS.get(self.format, options))
        ):
            raise ValueError(
                f"Feed {self.name!r} has options that {self.format} feeds do not take: {unsupported}."
            )
        if not self.dialect.separator or {
            len(self.dialect.quote),
            len(self.dialect.escape),
        } != {1}:
            raise ValueError(
                f"Feed {self.name!r} needs a separator, and a quote and escape of one character each."
            )
        if self.encoding not in ENCODINGS:
            raise ValueError(
                f"Feed {self.name!r} has encoding {self.encoding!r}; use one of {ENCODINGS}."
            )

    @property
    def dialect(self) -> CsvDialect:
        defaults = dict(
            zip(_DIALECT_OPTIONS, astuple(CsvDialect())),
            escape=self.options.get("quote", CsvDialect.quote),
        )
        resolved = (
            (self.options.get(name, default), default)
            for name, default in defaults.items()
        )
        return CsvDialect(
            *(
                _is_true(value) if isinstance(default, bool) else value
                for value, default in resolved
            )
        )

    @property
    def encoding(self) -> str:
        return self.options.get("encoding", "UTF-8").upper()

    @property
    def line_end(self) -> dict[str, str]:
        """The ``lineSep`` reader option, or an empty dict if any line break ends a record."""
        return {"lineSep": self.options["linesep"]} if "linesep" in self.options else {}

    @property
    def multi_line(self) -> bool:
        """Whether CSV records may contain quoted line breaks, or each JSON file is one object or array of objects."""
        return _is_true(self.options.get("multiline"))


def _is_true(value: object) -> bool:
    return str(value).lower() == "true"


CLINIC = ClaimFields(
    "CLINIC", "claim_id", "patient_id", "encounter_date", "claim_amount"
)
HOSPITAL = ClaimFields(
    "HOSPITAL",
    "hospital_claim_id",
    "patient_id",
    "admission_date",
    "total_facility_charges",
)
EDI = ClaimFields(
    "EDI-837",
    "claim_information.claim_id",
    "subscriber.patient_id",
    None,
    "claim_information.total_claim_charge_amount",
)

CLINIC_CSV_FEED = Feed(
    name="clinic_csv",
    folder="clinic",
    format="csv",
    table="bronze_clinic_claims_csv",
    claims=CLINIC,
    pattern="*.csv",
    # Keep numeric-looking codes as strings to preserve leading zeros.
    schema_hints="claim_id string, patient_id string, doctor_id string, diagnosis_code string",
)
CLINIC_PARQUET_FEED = Feed(
    "clinic_parquet",
    "clinic",
    "parquet",
    "bronze_clinic_claims_parquet",
    CLINIC,
    "*.parquet",
)
HOSPITAL_FEED = Feed(
    "hospital", "hospital", "parquet", "bronze_hospital_claims", HOSPITAL
)
EDI_FEED = Feed("edi_837", "edi_837", "json", "bronze_edi_837_claims", EDI)

CLINIC_FEEDS = (CLINIC_CSV_FEED, CLINIC_PARQUET_FEED)
FEEDS = (*CLINIC_FEEDS, HOSPITAL_FEED, EDI_FEED)

# Load both clinic formats into one untyped table, tagging each row with its source format.
MIXED_CLINIC_TABLE = "bronze_clinic_claims"
MIXED_CLINIC_FEEDS = tuple(
    replace(
        feed,
        table=MIXED_CLINIC_TABLE,
        typed=False,
        tags={SOURCE_FORMAT: feed.format.upper()},
    )
    for feed in CLINIC_FEEDS
)


def parse_feeds(json_text: str) -> list[Feed]:
    """Parse a JSON list of feeds. Each entry is a standard feed name or an object of ``Feed`` attributes."""

    def parse_entry(entry: str | dict) -> Feed:
        if isinstance(entry, str):
            return select_feeds(FEEDS, only=entry)[0]
        return Feed(**{**entry, "claims": ClaimFields(**entry["claims"])})

    return select_feeds(map(parse_entry, json.loads(json_text)))


def select_feeds(feeds: Iterable[Feed], only: str | None = None) -> list[Feed]:
    """Check that feed names are unique and return all feeds, or just the one named by ``only``."""
    feeds = list(feeds)
    names = [feed.name for feed in feeds]
    if len(set(names)) < len(names):
        raise ValueError(f"Feed names must be unique: {names}.")
    if only is not None and only not in names:
        raise ValueError(f"Unknown feed {only!r}; the feeds are {names}.")
    return [feed for feed in feeds if only in (None, feed.name)]


def group_feeds_by_table(feeds: Iterable[Feed]) -> dict[str, list[Feed]]:
    """Group feeds by their target Bronze table."""
    feeds_by_table: dict[str, list[Feed]] = {}
    for feed in feeds:
        feeds_by_table.setdefault(feed.table, []).append(feed)
    return feeds_by_table
