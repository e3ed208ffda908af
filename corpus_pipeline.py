"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes the full output of the
previous stage. All stages but the last preserve the input columns. Every stage returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from leasetally.llm import queries
from leasetally.llm.jaccard import drop_near_duplicates
from leasetally.llm.mixing import mix_sources, cyclic_weights
from leasetally.llm.packing import pack_documents
from leasetally.llm.quality import drop_low_quality
from leasetally.llm.secret_scan import redact_secrets
from leasetally.llm.tokens import resolve_vocabulary_path
from leasetally.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, including those with null or blank text."""
    model = queries.quality_model(docs, queries.read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model, queries.MIN_QUALITY_SCORE)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Rows with blank text or a null id are kept."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. No rows are dropped, and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including the null source, to its target share. Upsampled documents keep their id."""
    return mix_sources(
        docs,
        cyclic_weights(queries.SOURCE_WEIGHTS),
        queries.MIX_BUDGET,
        queries.MAX_COPIES,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ids and sequence position. Every copy of a document is packed."""
    chunks = pack_documents(docs, resolve_vocabulary_path(), queries.SEQUENCE_END_ID)
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("secrets", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
