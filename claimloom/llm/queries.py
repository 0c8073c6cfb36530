"""Predefined corpus queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url)
and ``embeddings`` (vec_id, embedding, label). Reference SQL follows each query whose result, or its rule-based part,
can be expressed in SQL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm import bpe
from claimloom.llm.chat import ChatTemplate, format_chats
from claimloom.llm.expressions import null_to_empty, uniform
from claimloom.llm.importance import resample
from claimloom.llm.jaccard import near_duplicate_groups
from claimloom.llm.licenses import scan_licenses
from claimloom.llm.mixing import MixConfig, by_magnitude, plan_mix, round_robin_weights
from claimloom.llm.neighbours import find_near_duplicates
from claimloom.llm.quality_rules import STATISTICS, judge_quality
from claimloom.llm.sharding import write_shards
from claimloom.llm.urls import classify_urls, extract_path
from claimloom.llm.vocabulary import Vocabulary
from claimloom.operators.skew import LookupTable
from claimloom.session import new_scratch_folder

SHARDS = 24
# Size in bytes of the id stored alongside each record's text.
RECORD_OVERHEAD = 8
TOKENIZER_FILE = "word_bpe_49k.json"
# Static URL rules as (host, path, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def sample_positive_documents(
    docs: DataFrame, labels: DataFrame, sample_size: int = 400_000
) -> DataFrame:
    """Sample documents labelled as high quality, for training a classifier.

    If there are more than ``sample_size`` positive labels, about that many are sampled by hashing the id. The sampled
    ids are small enough to broadcast, which avoids shuffling the text.
    """
    positive_ids = labels.filter(F.col("quality") == 1).select("doc_id")
    sampled_ids = positive_ids.filter(
        uniform("target", 0, "doc_id") * positive_ids.count() < sample_size
    ).distinct()
    return LookupTable(sampled_ids, ["doc_id"]).onto(
        docs.select("doc_id", "text"), "inner"
    )


def training_mix() -> MixConfig:
    """Return a mix config: 1.5x the corpus, round-robin source weights 5, 2, 1, and at most two copies per document."""
    return MixConfig(
        round_robin_weights([5, 2, 1]), scale=1.5, max_copies=2, preference=by_magnitude
    )


def compute_chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format the conversations and return counts and digests of the turns and loss text parsed from the output."""
    formatted = F.col("formatted")
    parsed = format_chats(turns, template).select(
        "conv_id",
        template.read_turns(formatted).alias("turns"),
        template.read_loss_text(formatted, F.col("loss_spans")).alias("loss"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def compute_token_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    encoded = bpe.encode(docs, vocabulary).withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(
                F.concat_ws(" ", F.col("ids").cast("array<string>")), 256
            ),
        }
    )
    return (
        bpe.decode(encoded, vocabulary)
        .withColumn("decoded_sha256", F.sha2("text", 256))
        .drop("text")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by its URL.

    The last number in a page's path is used as the ``doc_id`` join key to the labels. A page is bad if that document
    is low quality or toxic.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    last_number = F.try_element_at(
        F.regexp_extract_all(extract_path("url"), F.lit("[0-9]+"), 0), F.lit(-1)
    )
    url_doc_ids = pages.select("url", last_number.try_cast("long").alias("doc_id"))
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 or toxic = 1 as bad"
    )
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return classify_urls(pages, url_doc_ids.join(labels, "doc_id"), rules).drop("url")


URL_RULE_MATCHES_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the end-of-word BPE vocabulary in ``TOKENIZER_DIR``."""
    return compute_token_digests(read_corpus_table(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shuffled shards to the shared scratch folder and return each document's size, checksum, shard and slot."""
    sharded = write_shards(
        read_corpus_table(spark, data_dir), new_scratch_folder(spark, "shards"), SHARDS
    )
    return sharded.select(
        "doc_id",
        (F.octet_length(null_to_empty("text")).cast("long") + RECORD_OVERHEAD).alias(
            "size"
        ),
        F.crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run importance resampling, using the documents labelled as high quality as the target distribution."""
    docs = read_corpus_table(spark, data_dir)
    target = sample_positive_documents(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return resample(docs, target).select("doc_id", "log_weight", "draw", "kept")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics and flag documents that are short, repetitive or outliers for their language and source."""
    evaluated = judge_quality(read_corpus_table(spark, data_dir))
    return evaluated.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "kept",
        F.round("distance", 3).alias("distance"),
    )


BASE_STATISTICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS three
    FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS spots FROM repeated, range(3) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(spots, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and the most restrictive terms among them."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir))
    return scanned.select(
        "doc_id",
        "license",
        "dice",
        "terms",
        F.array_join("licenses", " ").alias("licenses"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    mix_plan = plan_mix(read_corpus_table(spark, data_dir), training_mix())
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT doc_id, unnest([array_to_string(words[place:place + 4], ' ')
                               FOR place IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM split WHERE len(words) > 0
    )
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles AS x JOIN shingles AS y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes AS x ON x.doc_id = a JOIN sizes AS y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n_shingles + y.n_shingles - common)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM split UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with the same label and a cosine similarity of at least 0.93, and report the audited recall."""
    result = find_near_duplicates(read_corpus_table(spark, data_dir, "embeddings"))
    recall = F.lit(result.recall).alias("audited_recall")
    return result.vectors.select("vec_id", "n_links", "component_id", "kept", recall)
