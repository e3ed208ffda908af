"""Per-document word shingle sets, filtered to the shingles that also occur in another document.

Documents are hash-partitioned into evenly sized packs. Shingle counts are pre-aggregated per pack before the global
merge, so even a shingle found in a third of all documents costs one entry per pack and is shuffled without document ids.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64, zeroifnull

from leasetally.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    batch_texts,
    hash_byte_ranges,
)
from leasetally.llm.batches import limit_arrow_batch_size
from leasetally.session import materialize, shuffles_released

PACK_BYTES = 8 * 2**20
# Hash text in batches of this size so that NumPy's temporary arrays fit in the CPU cache.
HASH_BATCH_BYTES = 2**18
# Per-document overhead in a task, excluding the text itself.
ROW_OVERHEAD_BYTES = 200
SHINGLE_SET_SCHEMA = (
    "doc_id long, n_shingles long, shared binary, prefix array<long>, home long"
)


def find_shared_shingles(
    docs: DataFrame, width: int, min_overlap: Fraction, pack_bytes: int = PACK_BYTES
) -> DataFrame:
    """Materialize each document's `n_shingles` and the 64-bit hashes of the shingles `shared` with other documents.

    Shingles are ordered globally, rarest first: by band (log2 of the document frequency), then by hash. For prefix
    filtering, any document containing at least a `min_overlap` fraction of another's shingles contains one from its
    `prefix` in that order. `home` is the first shingle in the prefix's highest band, which near-duplicates tend to have
    in common. `shared`, `prefix` and `home` are null unless at least that fraction of the shingles is shared.
    """
    docs = (
        limit_arrow_batch_size(docs)
        .select(col("doc_id").cast("long"), "text")
        .filter(col("doc_id").isNotNull())
    )
    (corpus_bytes,) = docs.agg(
        F.sum(zeroifnull(octet_length("text")) + ROW_OVERHEAD_BYTES)
    ).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_packs = max(parallelism, math.ceil((corpus_bytes or 0) / pack_bytes))
    # Shingles are counted by the high bits of their hash: a bucket id plus 32 bits. The rare collisions can only
    # overestimate a count, which retains a shingle that could have been pruned.
    key_shift = 32 - max(1, round(math.log2(num_packs)))

    packs_df = docs.withColumn("pack", pmod(xxhash64("doc_id"), num_packs)).repartition(
        num_packs, "pack"
    )
    counts_df = packs_df.groupBy("pack").applyInArrow(
        lambda pack: _count_pack_shingles(pack, width, key_shift),
        "bucket long, pack long, keys binary, counts binary",
    )
    shared_df = counts_df.groupBy("bucket").applyInArrow(
        _merge_bucket_counts, "pack long, bucket long, keys binary, bands binary"
    )
    shingle_sets_df = (
        packs_df.groupBy("pack")
        .cogroup(shared_df.repartition(num_packs, "pack").groupBy("pack"))
        .applyInArrow(
            lambda pack, shared_table: _build_shingle_records(
                pack, shared_table, width, key_shift, min_overlap
            ),
            SHINGLE_SET_SCHEMA,
        )
    )
    with shuffles_released(docs.sparkSession):
        return materialize(shingle_sets_df)


def compute_shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted hashes. A text with fewer than `width` words is a single shingle."""
    data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]).lower(), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    word_hashes = hash_byte_ranges(
        data, word_bounds[::2], word_bounds[1::2] - word_bounds[::2]
    )
    ngram_hashes = [word_hashes[:0], word_hashes]
    for length in range(1, width):
        ngram_hashes.append(
            splitmix64(ngram_hashes[length][:-1]) + word_hashes[length:]
        )
    for start, end in pairwise(
        np.searchsorted(
            word_bounds[::2], lengths_to_offsets([len(text) + 1 for text in texts])
        )
    ):
        length = min(width, end - start)
        hashes = np.sort(ngram_hashes[length][start : end - length + 1])
        yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _iter_pack_shingles(pack: pa.Table, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over (doc_id, shingles) in a pack, deduplicating ids by keeping the lexicographically largest text."""
    docs = pack.group_by("doc_id", use_threads=False).aggregate([("text", "max")])
    shingle_sets = (
        hashes
        for texts in batch_texts(docs["text_max"], HASH_BATCH_BYTES)
        for hashes in compute_shingle_sets(texts, width)
    )
    return zip(docs["doc_id"].to_pylist(), shingle_sets)


def _count_pack_shingles(pack: pa.Table, width: int, key_shift: int) -> pa.Table:
    hashes = np.concatenate(
        [shingles for _, shingles in _iter_pack_shingles(pack, width)]
    )
    keys, counts = np.unique(hashes >> key_shift, return_counts=True)
    buckets, sizes = np.unique(keys >> 32, return_counts=True)
    spans = list(pairwise(lengths_to_offsets(sizes)))
    return pa.table(
        {
            "bucket": buckets.astype(np.int64),
            "pack": pa.repeat(pack["pack"][0], len(buckets)),
            "keys": pa.array(
                [keys[start:end].astype(np.uint32).tobytes() for start, end in spans],
                pa.binary(),
            ),
            "counts": pa.array(
                [counts[start:end].astype(np.uint32).tobytes() for start, end in spans],
                pa.binary(),
            ),
        }
    )


def _merge_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Return each pack's keys in this bucket that occur more than once in the corpus, with their frequency bands."""
    keys, counts = (
        np.frombuffer(b"".join(bucket[name].to_pylist()), np.uint32)
        for name in ("keys", "counts")
    )
    key_codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.bincount(key_codes, weights=counts)[key_codes]
    shared_indices = np.flatnonzero(totals > 1)
    full_keys = keys[shared_indices] | np.uint64(bucket["bucket"][0].as_py() << 32)
    bands = np.log2(totals[shared_indices]).astype(np.uint8)
    sizes = [
        pack_keys.as_buffer().size // keys.itemsize for pack_keys in bucket["keys"]
    ]
    spans = list(pairwise(np.searchsorted(shared_indices, lengths_to_offsets(sizes))))
    return pa.table(
        {
            "pack": bucket["pack"],
            "bucket": bucket["bucket"],
            "keys": pa.array(
                [full_keys[start:end].tobytes() for start, end in spans], pa.binary()
            ),
            "bands": pa.array(
                [bands[start:end].tobytes() for start, end in spans], pa.binary()
            ),
        }
    )


def _build_shingle_records(
    pack: pa.Table,
    shared_table: pa.Table,
    width: int,
    key_shift: int,
    min_overlap: Fraction,
) -> pa.Table:
    shared_table = shared_table.sort_by("bucket")
    # Append a maximal sentinel key so that searchsorted always returns a valid index.
    shared_keys = np.frombuffer(
        b"".join([*shared_table["keys"].to_pylist(), b"\xff" * 8]), np.uint64
    )
    shared_bands = np.frombuffer(b"".join(shared_table["bands"].to_pylist()), np.uint8)
    rows = []
    for doc_id, shingles in _iter_pack_shingles(pack, width):
        keys = shingles >> key_shift
        positions = np.searchsorted(shared_keys, keys)
        shared_indices = np.flatnonzero(shared_keys[positions] == keys)
        rows.append({"doc_id": doc_id, "n_shingles": len(shingles)})
        prefix_size = len(shared_indices) - math.ceil(min_overlap * len(shingles)) + 1
        if len(shared_indices) and prefix_size > 0:
            hashes = shingles[shared_indices].view(np.int64)
            bands = shared_bands[positions[shared_indices]]
            prefix_indices = np.argsort(bands, kind="stable")[:prefix_size]
            home_shingle = hashes[prefix_indices[bands[prefix_indices].argmax()]]
            rows[-1] |= {
                "shared": hashes.tobytes(),
                "prefix": hashes[prefix_indices],
                "home": home_shingle,
            }
    int64 = pa.int64()
    fields = {
        "doc_id": int64,
        "n_shingles": int64,
        "shared": pa.binary(),
        "prefix": pa.list_(int64),
        "home": int64,
    }
    return pa.Table.from_pylist(rows, pa.schema(fields))
