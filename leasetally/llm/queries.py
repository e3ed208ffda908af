"""Queries that run each corpus operator on a full table from a data directory, using production settings."""

import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    zeroifnull,
)

from leasetally.llm import mixing, packing, token_files
from leasetally.llm.embedding_dedup import find_embedding_duplicates
from leasetally.llm.jaccard import jaccard_join
from leasetally.llm.language import fit_language_model, identify_languages
from leasetally.llm.neighbours import build_index, find_nearest_neighbours
from leasetally.llm.quality import QualityModel, fit_quality_model, score_quality
from leasetally.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from leasetally.llm.sharding import document_size, shard_documents
from leasetally.llm.tokens import resolve_vocabulary_path
from leasetally.session import materialize, new_scratch_folder

MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_COPIES = 2
SEQUENCE_END_ID, FILE_END_ID = 1, 2
NUM_SHARDS = 16
QUERY_EVERY, NEIGHBOURS = 20, 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on 5-word shingles and Jaccard similarity >= 0.75."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the 4096-token sequences, with a checksum in place of its token ids."""
    docs_df = read_table(spark, data_dir, "documents")
    packed_df = packing.pack_documents(
        docs_df, resolve_vocabulary_path(tokenizer_dir), SEQUENCE_END_ID
    )
    return packed_df.withColumn("token_ids", crc32("token_ids")).withColumnRenamed(
        "token_ids", "ids_crc32"
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 16 shards balanced by byte size.

    Adding a shard under this strategy recomputes all shard boundaries, so `grown_shard` is always null.
    """
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shard_documents(docs_df, NUM_SHARDS).select(
        "doc_id",
        document_size().alias("size"),
        zeroifnull(crc32("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are `held_out` from training for evaluation."""
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_in_fold(1, 3).alias("held_out")
    )
    model = fit_language_model(docs_df.filter(~col("held_out")))
    return identify_languages(docs_df, model).drop("text", "lang")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors_df),
        vectors_df.filter(col("vec_id") % QUERY_EVERY == 0),
        NEIGHBOURS,
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate group, based on matching labels and cosine similarity >= 0.98."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def quality_model(docs_df: DataFrame, labels_df: DataFrame) -> QualityModel:
    """Fit a quality model using documents labelled as good as positives, excluding the 20% holdout set."""
    return fit_quality_model(
        docs_df.filter(~_is_in_fold(0, 5)), labels_df.filter(col("quality") == 1)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label. 20% are `held_out` from training for evaluation."""
    docs_df = read_table(spark, data_dir, "documents")
    scored_df = score_quality(
        docs_df, quality_model(docs_df, read_table(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored_df.select(
        "doc_id",
        _is_in_fold(0, 5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a checksum of those matching known patterns."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document (`taken`) for a mix of 150% of the corpus, with cyclic weights 5, 2, 1."""
    docs_df = read_table(spark, data_dir, "documents")
    plan_df = mixing.plan_mix(
        docs_df, mixing.cyclic_weights(SOURCE_WEIGHTS), MIX_BUDGET, MAX_COPIES
    )
    sampled_words = col("size") * col("copies")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
        "source",
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token ids to ORC files in the shared folder, then read back each document's offset, length and checksum."""

    def compute_checksums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids = batch["token_ids"].values.to_numpy().astype("<i4", copy=False)
            checksums = [
                zlib.crc32(token_ids[start:end])
                for start, end in pairwise(batch["token_ids"].offsets.to_numpy())
            ]
            yield batch.drop_columns("token_ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    output_dir = new_scratch_folder(spark)
    docs_df = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs_df, output_dir, resolve_vocabulary_path(tokenizer_dir), FILE_END_ID
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    checksums_df = tokens_df.mapInArrow(
        compute_checksums, "doc_id long, n_tokens long, position long, ids_crc32 long"
    )
    return token_files.add_start_offsets(materialize(checksums_df)).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
