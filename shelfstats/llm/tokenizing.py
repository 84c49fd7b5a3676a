"""Tokenize documents and split the token ids into pieces that fit a training sequence.

Token ids are stored as binary, four bytes each, little-endian, so a data loader can read them with ``np.frombuffer``.
"""

import os
import string
import struct
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfstats.llm.corpus import document_id, sanitized_text
from shelfstats.llm.words import slice_batches

ID_BYTES = 4
_BATCH_BYTES = 16 << 20
# Words and token ids use far more memory than the source text, so batches are processed in chunks of these sizes.
_STEP_BYTES, _STEP_WORDS = 1 << 20, 10_000
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PROBE_TEXT = " end".join(
    [
        f"The cat's  hat:\n\tÉtÉ 2024... (naïve) x_1 a.b; Wait!? {_LATIN_LETTERS}",
        *string.punctuation,
    ]
)
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of the named tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes batches of texts, tokenizing each distinct word only once per batch.

    Many tokenizers drop whitespace and split off trailing punctuation, so a text's ids are the concatenated ids of
    its words, and a few distinct words make up most of any text. They also normalize Latin words letter by letter,
    so those words can be passed directly to the model. If a probe text shows that these assumptions do not hold,
    the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = {
            ord(letter): self._prepared(letter) for letter in _LATIN_LETTERS
        }
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE_TEXT, *added_tokens])
        self.by_word = next(self._word_by_word(pa.array([probe])))[
            0
        ].as_py() == self._whole(probe)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, without adding special tokens."""
        return _concat_binary_arrays(self.encode_in_steps(texts))

    def encode_in_steps(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Like ``encode``, but yield results in chunks to avoid holding all token ids in memory."""
        return (
            self._word_by_word(texts)
            if self.by_word
            else iter([_encode_deduplicated(texts, self._whole)])
        )

    def _word_by_word(self, texts: pa.Array) -> Iterator[pa.Array]:
        offsets, word_chunks = [], []
        for chunk in slice_batches([pa.record_batch({"text": texts})], _STEP_BYTES):
            word_lists = pc.ascii_split_whitespace(chunk["text"])
            offsets.append(word_lists.offsets)
            word_chunks.append(word_lists.flatten().dictionary_encode())
        if not word_chunks:
            return
        word_chunks = pa.chunked_array(word_chunks).unify_dictionaries().chunks
        vocabulary = word_chunks[0].dictionary
        starts = range(0, len(vocabulary), _STEP_WORDS)
        ids = _concat_binary_arrays(
            self._of_words(vocabulary.slice(start, _STEP_WORDS)) for start in starts
        )
        for chunk_offsets, words in zip(offsets, word_chunks, strict=True):
            yield pc.binary_join(
                pa.ListArray.from_arrays(chunk_offsets, ids.take(words.indices)),
                pa.scalar(b""),
            )

    def _of_words(self, words: pa.Array) -> pa.Array:
        stripped = pc.ascii_rtrim(words, string.punctuation)
        is_latin = pc.match_substring_regex(stripped, f"^[{_LATIN_LETTERS}]+$")
        latin_words = pc.if_else(is_latin, stripped, "").to_numpy(zero_copy_only=False)
        normalized = pa.array(
            "\0".join(latin_words).translate(self._spelling).split("\0")
        )
        remainders = pc.if_else(is_latin, pc.utf8_ltrim(words, _LATIN_LETTERS), words)
        separator = pa.scalar(b"")
        return pc.binary_join_element_wise(
            _encode_deduplicated(normalized, self._direct),
            _encode_deduplicated(remainders, self._whole),
            separator,
        )

    def _whole(self, text: str) -> bytes:
        return _pack_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def _direct(self, normalized: str) -> bytes:
        return _pack_token_ids(
            [token.id for token in self._model.tokenize(normalized)]
            if normalized
            else []
        )

    def _prepared(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a single letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _concat_binary_arrays(arrays: Iterable[pa.Array]) -> pa.Array:
    return pa.concat_arrays([pa.array([], pa.binary()), *arrays])


def _encode_deduplicated(texts: pa.Array, encode: Callable[[str], bytes]) -> pa.Array:
    dict_array = texts.dictionary_encode()
    ids = [
        encode(text) for text in dict_array.dictionary.to_numpy(zero_copy_only=False)
    ]
    return pa.array(ids, pa.binary()).take(dict_array.indices)


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str | Path, max_length: int, separator_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``separator_id``, and split into pieces of ``max_length`` tokens if longer.

    Each row has ``doc_id``, the ``piece`` index, its ``start`` offset in the document, its ``length`` and its ``ids``.
    A null or empty text yields only the separator. ``tokenizer_path`` is a local file, broadcast to the executors.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    separator = _pack_token_ids([separator_id])
    max_piece_bytes = max_length * ID_BYTES

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, _BATCH_BYTES):
            encoder = encoder or Encoder(tokenizer_json.value)
            doc_ids = iter(batch["doc_id"].to_pylist())
            for encoded in encoder.encode_in_steps(batch["text"]):
                pieces = []
                for text_ids in encoded.to_pylist():
                    doc_id, ids = next(doc_ids), text_ids + separator
                    for piece_index, offset in enumerate(
                        range(0, len(ids), max_piece_bytes)
                    ):
                        piece = ids[offset : offset + max_piece_bytes]
                        pieces.append(
                            (
                                doc_id,
                                piece_index,
                                piece_index * max_length,
                                len(piece) // ID_BYTES,
                                piece,
                            )
                        )
                yield pa.record_batch(
                    list(zip(*pieces, strict=True)), schema=_PIECE_SCHEMA
                )
            # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its allocations.
            pa.default_memory_pool().release_unused()

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(document_id(), sanitized_text()).mapInArrow(
        tokenize_batches, schema
    )
