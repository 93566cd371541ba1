"""Tokenize documents and split their token ids into chunks that fit a training sequence."""

import itertools
import json
import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from varve.llm.batches import Batches, prepare_arrow_input, map_rows, split_batches

ID_TYPE = np.dtype("<u4")
PIECES = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)

# Size limit of each Python worker's word cache. When it is exceeded, the newest half of the entries is evicted.
MEMORY_BYTES = 24 << 20


def get_tokenizer_path(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, max_tokens: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split the result into chunks of at most ``max_tokens``.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    encoded as little-endian uint32. A null or empty text produces only the EOS token. Duplicate rows and rows with a
    null id are also tokenized. ``tokenizer_path`` points to a Hugging Face ``tokenizers`` file, which only needs to be
    readable from the driver.
    """
    # Workers reuse their copy of a broadcast value across tasks, so the encoder and its word cache are stored in it.
    worker_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def iter_chunks(batches: Batches) -> Iterator[tuple]:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = WordCachingEncoder(
                worker_state.value["definition"]
            )
        encoder = worker_state.value["encoder"]
        for batch in split_batches(batches, max_bytes=2 << 20):
            for doc_id, encoded in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())
            ):
                ids = np.frombuffer(encoded + eos_bytes, ID_TYPE)
                for start in range(0, len(ids), max_tokens):
                    chunk = ids[start : start + max_tokens]
                    yield doc_id, start, len(chunk), len(ids), chunk.tobytes()

    return map_rows(
        prepare_arrow_input(documents, "bigint(doc_id) AS doc_id"), iter_chunks, PIECES
    )


class WordCachingEncoder:
    """Tokenizer wrapper that caches the token ids of each distinct word without changing the output.

    A byte-level tokenizer pre-tokenizes text into words before merging bytes, so texts can safely be split at
    guaranteed word boundaries. Other tokenizers receive whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _splits_at_spaces(json.loads(definition))
        # Word cache, with a sorted hash index into its rows. A dict would use four times the memory.
        self._known = self._tokenized([b""])
        self._hashes = np.zeros(1, np.int64)
        self._rows = np.zeros(1, np.int32)

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text as little-endian uint32 bytes."""
        data = b"".join(texts)
        text_starts = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_boundary[2:-1] = _word_starts(np.frombuffer(data, np.uint8))
        is_boundary[text_starts] = True
        word_offsets = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._look_up(words.dictionary).cast(pa.large_binary())
        _, offsets, values = ids.take(words.indices).buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            np.searchsorted(word_offsets, text_starts)
        ].tolist()
        return [
            values[start:end].to_pybytes() for start, end in itertools.pairwise(bounds)
        ]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, tokenizing and caching any cache misses."""
        if self._known.nbytes > MEMORY_BYTES:
            self._known = self._known.slice(0, (len(self._known) + 1) // 2)
            keep_mask = self._rows < len(self._known)
            self._hashes, self._rows = self._hashes[keep_mask], self._rows[keep_mask]

        word_bytes = words.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, word_bytes), np.int64, len(word_bytes))
        positions = np.searchsorted(self._hashes, hashes)
        rows = self._rows.take(positions, mode="clip")
        misses = np.flatnonzero(
            pc.not_equal(self._known["word"].take(rows), words).to_numpy(
                zero_copy_only=False
            )
        )
        misses = misses[np.argsort(hashes[misses])]
        rows[misses] = len(self._known) + np.arange(len(misses))
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._rows = np.insert(self._rows, positions[misses], rows[misses])
        word_batches = (
            word_bytes[misses[start : start + 512]]
            for start in range(0, len(misses), 512)
        )
        self._known = pa.concat_batches(
            [self._known, *map(self._tokenized, word_batches)]
        )
        pa.default_memory_pool().release_unused()
        return self._known["ids"].take(rows)

    def _tokenized(self, words: Sequence[bytes]) -> pa.RecordBatch:
        decoded = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * ID_TYPE.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(np.array(encoding.ids, ID_TYPE)),
        ]
        ids = pa.Array.from_buffers(pa.binary(), len(words), buffers)
        return pa.record_batch({"word": pa.array(words, pa.binary()), "ids": ids})


def _splits_at_spaces(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            set(token["content"]) & set(" \n.,") or token["lstrip"] or token["rstrip"]
            for token in definition.get("added_tokens", [])
        )
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[2:]`` marking the bytes that are guaranteed to start a new word.

    These are a space or newline after a visible character, a letter after a single newline, and a period or comma
    after a letter.
    """
    second_prev_byte = data[:-2]
    prev_byte = data[1:-1]
    byte = data[2:]
    # These values cover the second-to-last UTF-8 byte of every non-ASCII whitespace character.
    maybe_whitespace = np.logical_or.reduce(
        [second_prev_byte == code for code in (0x80, 0x81, 0x9A, 0xA0, 0xC2)]
    )
    after_visible = (prev_byte > ord(" ")) & ~maybe_whitespace
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    line_breaks = after_visible & (byte == ord("\n"))
    punctuation = is_letter[1:-1] & ((byte == ord(".")) | (byte == ord(",")))
    starts = line_breaks | punctuation | after_visible & (byte == ord(" "))
    starts[1:] |= line_breaks[:-1] & is_letter[3:]
    return starts
