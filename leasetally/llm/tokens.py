"""Document tokenization using a vocabulary file from the `tokenizers` library.

The library spends most of its time computing offsets that we do not use, and repeats that work for every occurrence of
a word. When a vocabulary tokenizes words independently, each worker therefore encodes each distinct word once and
caches the result. Caching does not change the token ids.
"""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from leasetally.errors import MissingInputError
from leasetally.llm.arrays import lengths_to_offsets, batch_texts, hash_byte_ranges
from leasetally.llm.batches import limit_arrow_batch_size

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
# Size limit of the per-worker word cache (about a million words), and the number of hash bits used to index it.
REMEMBERED_BYTES, SLOT_BITS = 48 * 2**20, 22

# Normalizer and pre-tokenizer config of a lowercase vocabulary with end-of-word markers, as serialized in its file.
# In such a vocabulary, no token spans whitespace or the boundary between a letter and a digit or punctuation mark.
WORD_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Letters that the config above neither normalises nor splits on.
LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"

# Builds an output batch from document ids, their flattened token ids, and each document's offset into those token ids.
BatchBuilder = Callable[[pa.Array, np.ndarray, np.ndarray], pa.RecordBatch]


def resolve_vocabulary_path(
    folder: str | None = None, name: str = WORD_VOCABULARY_FILE
) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise MissingInputError(
            f"Give the folder that holds {name}, or name it in TOKENIZER_DIR."
        )
    return str(Path(folder, name))


def encode_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    build_batch: BatchBuilder,
    schema: str,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and build the output with `build_batch`, preserving row order.

    Null text is treated as empty. The vocabulary file is read on the driver and broadcast, since its size does not
    depend on the corpus.
    """
    definition = Path(vocabulary).read_text(encoding="utf-8")
    encoder_cls = (
        CachedWordEncoder
        if _supports_word_caching(json.loads(definition))
        else TextEncoder
    )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse their copy of a broadcast across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = encoder_cls(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in batch_texts(batch["text"], encoder.bytes_at_once):
                ids, offsets = encoder.encode(texts)
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                yield build_batch(
                    doc_ids[: len(texts)],
                    terminated_ids,
                    offsets + np.arange(len(offsets)),
                )
                doc_ids = doc_ids[len(texts) :]
        pa.default_memory_pool().release_unused()

    return (
        limit_arrow_batch_size(docs)
        .select(col("doc_id").cast("long"), "text")
        .mapInArrow(encode_batches, schema)
    )


class TextEncoder:
    """Encoder that supports any vocabulary and tokenizes one text at a time."""

    bytes_at_once = 2**20

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        ids = pa.array(
            [self._encode_one(text.decode(errors="replace")) for text in texts],
            pa.list_(pa.int32()),
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _encode_one(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class CachedWordEncoder(TextEncoder):
    """Encoder for vocabularies matching `WORD_TOKENIZER_CONFIG` that calls the tokenizer only on word cache misses."""

    bytes_at_once = 2 * 2**20

    def __init__(self, definition: str):
        super().__init__(definition)
        self._model = self._tokenizer.model
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._model_spelling = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in LOWERCASE_LETTERS
        }
        self._words = pa.array([b""])
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        self._places = np.zeros(2**SLOT_BITS, np.int32)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(_normalise_texts(texts))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._recall(dict_encoded.dictionary.cast(pa.binary())).take(
            dict_encoded.indices
        )
        return ids.values.to_numpy(), ids.offsets.take(words.offsets).to_numpy()

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding and caching any misses.

        When the cache is full, the newer half is evicted, since the words seen first tend to be the most frequent.
        """
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            num_retained = (len(self._words) + 1) // 2
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
            self._places[self._places >= num_retained] = 0
        lengths = pc.binary_length(words).to_numpy()
        data = np.frombuffer(words.buffers()[2].to_pybytes() + bytes(8), np.uint8)
        slots = hash_byte_ranges(data, lengths_to_offsets(lengths), lengths) >> (
            64 - SLOT_BITS
        )
        cache_indices = self._places[slots]
        # Hash slots can collide, so verify the cached word. A word whose slot was overwritten is encoded again.
        misses = np.flatnonzero(pc.not_equal(self._words.take(cache_indices), words))
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._places[slots[misses]] = cache_indices[misses]
        new_words = words.take(misses)
        new_ids = pa.array(
            map(self._encode_word, new_words.to_pylist()),
            self._ids.type,
            size=len(new_words),
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def _encode_word(self, word_bytes: bytes) -> list[int]:
        word = word_bytes.decode(errors="replace")
        if word.lstrip(LOWERCASE_LETTERS):
            return self._encode_one(word)
        return [
            token.id
            for token in self._model.tokenize(word.translate(self._model_spelling))
        ]


def _supports_word_caching(definition: dict) -> bool:
    return all(
        definition.get(step) == settings
        for step, settings in WORD_TOKENIZER_CONFIG.items()
    ) and all(
        re.fullmatch(r"<\|[a-z]+\|>", token["content"]) and not token["single_word"]
        for token in definition["added_tokens"]
    )


def _normalise_texts(texts: list[bytes]) -> pa.Array:
    """Lowercase A-Z and insert a space between a letter and a following digit or punctuation mark, preserving token ids.

    Special tokens such as <|endoftext|> match only in lowercase, so a text that may contain one keeps its case.
    """
    data = np.frombuffer(
        b"".join(text if b"<|" in text else text.lower() for text in texts), np.uint8
    )
    after_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    split_points = (
        np.flatnonzero(after_letter & (data[1:] >= ord("!")) & (data[1:] <= ord("@")))
        + 1
    )
    offsets = lengths_to_offsets([len(text) for text in texts])
    offsets += np.searchsorted(split_points, offsets)
    spaced_data = np.insert(data, split_points, ord(" "))
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(spaced_data)
    )
