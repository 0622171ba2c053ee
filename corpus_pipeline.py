"""Four-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the input columns. Rows
with a null ``doc_id`` are dropped, rows are deduplicated by ``doc_id``, null text is treated as
empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from stopclock.llm.frames import deduplicate_by_id, lookup, stage
from stopclock.llm.jaccard import JaccardJoin, JoinSettings
from stopclock.llm.packing import pack_documents
from stopclock.llm.quality import evaluate_quality
from stopclock.llm.queries import BYTE_TOKENIZER, read_documents
from stopclock.llm.suffix_dedup import remove_repeated_bytes
from stopclock.llm.tokenizer import get_tokenizer_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short or repetitive, or outside their perplexity band."""
    return _exclude_docs(docs, evaluate_quality(docs).where("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    clusters = JaccardJoin(docs, JoinSettings(words=5, threshold=0.8)).groups()
    return _exclude_docs(docs, clusters.where("component_id != doc_id"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of 200 bytes or more, and drop documents that become empty."""
    passthrough_columns = [name for name in docs.columns if name != "text"]
    deduplicated = remove_repeated_bytes(
        docs, min_bytes=200, carry=tuple(passthrough_columns)
    )
    remaining = deduplicated.where("n_bytes = 0 OR kept_text != ''")
    cleaned = remaining.select("carried.*", col("kept_text").alias("text"))
    return cleaned.withColumn("n_chars", length("text").cast("long")).select(
        *docs.columns
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks packed into sequences of up to 2048 tokens."""
    chunks = pack_documents(docs, get_tokenizer_path(BYTE_TOKENIZER))
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    docs = read_documents(spark, sf_dir)
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs


def _exclude_docs(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    remaining = deduplicate_by_id(docs).join(
        lookup(excluded.select("doc_id")), "doc_id", "left_anti"
    )
    return remaining.select(*docs.columns)
