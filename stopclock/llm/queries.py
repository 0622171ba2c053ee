"""Queries that run each operator on a full table and report counts and digests for comparison."""

from datetime import UTC, datetime
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
)

from stopclock.llm.chunk_encoding import encode_documents
from stopclock.llm.html_text import extract_main_text
from stopclock.llm.jaccard import JaccardJoin, JoinSettings
from stopclock.llm.licenses import scan_licenses
from stopclock.llm.packing import pack_documents
from stopclock.llm.quality import evaluate_quality
from stopclock.llm.substring_dedup import remove_repeated_passages
from stopclock.llm.suffix_dedup import remove_repeated_bytes
from stopclock.llm.tokenizer import get_tokenizer_path
from stopclock.llm.warc import read_archive, write_archive
from stopclock.workspace import make_unique_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
BASE_PHRASES = ("mit license", "apache license", "general public license")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table from ``folder``."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{folder}/documents.parquet")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the web pages table from ``folder``."""
    return spark.read.schema(PAGES_SCHEMA).parquet(f"{folder}/pages.parquet")


def load_reference_sql(name: str) -> str:
    """Load the DuckDB reference SQL that computes a query's leading columns from ``documents``."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 200-byte substrings repeated anywhere in the corpus and summarize each document."""
    return remove_repeated_bytes(read_documents(spark, folder), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    archive_path = make_unique_path(spark, "warc")
    write_archive(read_pages(spark, folder), archive_path, datetime.now(UTC))
    records = read_archive(spark, archive_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licenses and locate mentions of the three most common ones."""
    licenses_df = scan_licenses(read_documents(spark, folder))
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    return licenses_df.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(array_sort(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
        "expression",
        "terms",
    )


def perplexity_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter."""
    return evaluate_quality(read_documents(spark, folder))


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_pages(spark, folder))
    return texts.withColumn("n_chars", length("text").cast("long"))


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.9 over 3-word shingles."""
    return JaccardJoin(
        read_documents(spark, folder), JoinSettings(words=3, threshold=0.9)
    ).groups()


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages that occur in earlier documents and summarize each document."""
    deduped_df = remove_repeated_passages(read_documents(spark, folder), min_words=50)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each document, decode the token ids and return digests of both."""
    docs = read_documents(spark, folder)
    return encode_documents(
        docs, get_tokenizer_path(WORD_TOKENIZER), decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        col("reused").alias("reused_bytes"),
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of up to 2048 tokens and checksum each piece's token ids."""
    pieces = pack_documents(
        read_documents(spark, folder), get_tokenizer_path(BYTE_TOKENIZER)
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")
