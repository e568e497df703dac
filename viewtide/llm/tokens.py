"""Tokenize documents and split them into chunks that fit the maximum sequence length."""

import os
import struct
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from viewtide.llm.corpus import utf8_bytes
from viewtide.llm.tasks import map_slices

ID_BYTES = 4

_SLICE_BYTES = 1 << 22
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 40
_PROBE_TEXT = "  Mixed CASE, café!\tIt's 42% done;\n\nwhy? end: a# b$ c& d* e%... ok."


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the ids into chunks of ``max_tokens`` (the last may be shorter).

    Each output row has ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length``, and ``ids`` packed as little-endian uint32. ``tokenizer_file`` is a JSON file in the ``tokenizers``
    format and only needs to exist on the driver.

    Texts are never truncated, and a null or empty text produces only ``end_id``. Every row is tokenized, including
    rows with a null or duplicate id. Empty input returns no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded_docs = [
            ids + _pack_ids([end_id])
            for ids in _get_worker_encoder(definition.value).encode(batch["text"])
        ]
        chunks = [
            (row_index, start, ids[start * ID_BYTES : (start + max_tokens) * ID_BYTES])
            for row_index, ids in enumerate(encoded_docs)
            for start in range(0, len(ids) // ID_BYTES, max_tokens)
        ]
        row_indices, starts, ids = zip(*chunks)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(list(row_indices)),
                "piece": pa.array(
                    [start // max_tokens for start in starts], pa.int32()
                ),
                "start": starts,
                "length": [len(chunk) // ID_BYTES for chunk in ids],
                "ids": ids,
            }
        )

    texts = docs.select(docs["doc_id"].cast("long"), utf8_bytes().alias("text"))
    return map_slices(
        texts,
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
        _SLICE_BYTES,
    )


class Encoder:
    """Encodes texts as packed token ids.

    A tokenizer that ignores case and whitespace gives a word the same ids regardless of context. If a probe text
    confirms this, each word is tokenized once and cached, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered: dict[bytes, bytes] = {}
        added_tokens = " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = f"{_PROBE_TEXT} {added_tokens} {added_tokens.upper()} ".encode()
        self.works_by_word = self._by_word(pa.array([probe])).to_pylist() == [
            self._tokenize(probe)
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        return (
            self._by_word(texts).to_pylist()
            if self.works_by_word
            else list(map(self._tokenize, texts.to_pylist()))
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        return _encode_by_word(
            texts, lambda raw_words: _encode_by_word(_folded(raw_words), self._look_up)
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if len(self._remembered) > _MAX_CACHED_WORDS:
            self._remembered.clear()
        words = words.view(pa.binary()).to_numpy(zero_copy_only=False)
        return pa.array(
            [self._remembered.get(word) or self._learn(word) for word in words],
            pa.binary(),
        )

    def _learn(self, word: bytes) -> bytes:
        ids = self._tokenize(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._remembered[word] = ids
        return ids

    def _tokenize(self, text: bytes) -> bytes:
        return _pack_ids(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> Encoder:
    """Return an encoder that is cached per Python worker and reused across tasks."""
    return Encoder(definition)


def _encode_by_word(
    texts: pa.Array, encode_distinct: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    words = pc.ascii_split_whitespace(texts.view(pa.string()))
    dict_encoded = words.flatten().dictionary_encode()
    ids = encode_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")


def _folded(words: pa.Array) -> pa.Array:
    """Lowercase words and split off trailing punctuation to reduce the number of distinct words."""
    normalized = pc.replace_substring_regex(
        pc.ascii_lower(words), "([a-z])([!#$%&*,.:;?])", r"\1 \2"
    )
    # Skip words that may contain special tokens such as <|endoftext|> or combining accents: the tokenizer
    # matches the former and composes the latter before lowercasing.
    return pc.if_else(pc.match_substring_regex(words, r"[<\[\pM]"), words, normalized)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
