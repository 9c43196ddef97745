"""Encode full texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wardline.errors import MissingInputError
from wardline.llm.arrays import iter_batch_slices
from wardline.llm.documents import limit_text_batches

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_BYTES_AT_ONCE = 4 << 20
_WORDS_PER_CALL = 512
_MAX_CACHE_BYTES = 64 << 20
_SPACE, _LETTER, _MARK = 1, 2, 3
_CHAR_CLASSES = {
    _SPACE: string.whitespace,
    _LETTER: string.ascii_letters,
    _MARK: ".,;:!?#$%&*",
}
_BYTE_CLASS_TABLE = bytes(
    sum(char_class for char_class, chars in _CHAR_CLASSES.items() if chr(byte) in chars)
    for byte in range(256)
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its encoding options. The file only needs to exist on the driver."""

    path: str
    by_word: bool = False
    """Whether the tokenizer drops white space and ends a word there, and between a letter and a punctuation mark.
    Each distinct word is then encoded only once."""
    special_tokens: bool = True
    """Whether a special token's string in a text gives its id, instead of being ordinary text."""

    @classmethod
    def named(
        cls, file_name: str, directory: str | None = None, **options: bool
    ) -> "Vocabulary":
        """Create a vocabulary for ``file_name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
        if not directory:
            raise MissingInputError(
                f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {file_name}"
            )
        return cls(os.path.join(directory, file_name), **options)


def make_text_encoder(
    spark: SparkSession, vocabulary: Vocabulary, id_bytes: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, pa.Array]]]:
    """Build an executor-side function that tokenizes batches of ``valid_utf8_text``.

    The function yields batch slices of a few megabytes, each paired with its token ids. Ids are packed as
    little-endian unsigned integers of ``id_bytes`` bytes.
    """
    if not os.path.isfile(vocabulary.path):
        raise MissingInputError(f"Tokenizer not found at {vocabulary.path}")
    config = json.loads(Path(vocabulary.path).read_bytes()) | {
        "truncation": None,
        "padding": None,
    }
    tokenizer_args = (
        json.dumps(config),
        vocabulary.by_word,
        vocabulary.special_tokens,
        id_bytes,
    )
    _CachingTokenizer(*tokenizer_args).check()
    broadcast_state = spark.sparkContext.broadcast({"arguments": tokenizer_args})
    limit_text_batches(spark)

    def encode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        # Workers reuse broadcast values across tasks, so storing the tokenizer there preserves its word cache.
        worker_state = broadcast_state.value
        for batch in batches:
            if "tokenizer" not in worker_state:
                worker_state["tokenizer"] = _CachingTokenizer(
                    *worker_state["arguments"]
                )
            for row_slice in iter_batch_slices(
                pc.binary_length(batch["text"]).to_numpy(), _BYTES_AT_ONCE
            ):
                yield batch[row_slice], worker_state["tokenizer"].encode(
                    batch["text"][row_slice]
                )
        pa.default_memory_pool().release_unused()

    return encode


class _CachingTokenizer:
    """A tokenizer with a bounded per-word cache of token ids. Nothing is evicted, as frequent words appear early."""

    def __init__(
        self, config_json: str, by_word: bool, special_tokens: bool, id_bytes: int
    ):
        # Disable tokenizer threads by default, since Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.encode_special_tokens = not special_tokens
        self._by_word = by_word
        self._id_type = np.dtype(f"<u{id_bytes}")
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._words = pa.chunked_array([], pa.string())
        self._word_ids = pa.chunked_array([], pa.binary())

    def check(self) -> None:
        """Raise if token ids overflow their dtype, or if ``by_word`` is set for a whitespace-sensitive tokenizer."""
        if len(self._ends_word) > np.iinfo(self._id_type).max + 1:
            raise ValueError(
                f"The vocabulary does not fit ids of {self._id_type.itemsize} bytes"
            )
        probe = " One,  two!?\nthree "
        if self.encode(pa.array([probe])).to_pylist() != [self._ids(probe).tobytes()]:
            raise ValueError(
                "This tokenizer heeds white space and cannot be applied word by word"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._by_word:
            return self._one_by_one(texts)
        word_lists = _words(texts)
        raw_words = word_lists.values.dictionary_encode()
        trimmed_words = pc.ascii_rtrim_whitespace(
            raw_words.dictionary
        ).dictionary_encode()
        ids = self._recall(trimmed_words.dictionary).take(
            trimmed_words.indices.take(raw_words.indices)
        )
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding only the cache misses."""
        positions = pc.index_in(self._words, value_set=words)
        cached_indices = positions.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[cached_indices] = False
        is_alpha = pc.utf8_is_alpha(words.filter(is_new)).to_numpy(zero_copy_only=False)
        alpha_indices = np.flatnonzero(is_new)[is_alpha]
        other_indices = np.flatnonzero(is_new)[~is_alpha]
        index_batches = np.split(
            alpha_indices, range(_WORDS_PER_CALL, len(alpha_indices), _WORDS_PER_CALL)
        )
        new_ids = [
            *(self._together(words.take(indices)) for indices in index_batches),
            self._one_by_one(words.take(other_indices)),
        ]
        new_words = words.take(np.concatenate([alpha_indices, other_indices]))
        ids = pa.concat_arrays(
            [*self._word_ids.filter(positions.is_valid()).chunks, *new_ids]
        )
        if (
            len(new_words)
            and self._words.nbytes + self._word_ids.nbytes < _MAX_CACHE_BYTES
        ):
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._word_ids = pa.chunked_array(
                [*self._word_ids.chunks, pa.concat_arrays(new_ids)]
            )
        order = np.empty(len(words), np.int64)
        order[np.concatenate([cached_indices, alpha_indices, other_indices])] = (
            np.arange(len(words))
        )
        return ids.take(order)

    def _together(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words in one call, or individually if end-of-word tokens do not delimit them."""
        ids = self._ids(
            pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[
                0
            ].as_py()
        )
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(words):
            return self._one_by_one(words)
        offsets = (np.append(0, word_ends) * ids.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._ids(text).tobytes() for text in texts.to_pylist()], pa.binary()
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, self._id_type)


def _words(texts: pa.Array) -> pa.ListArray:
    """Split each text after ASCII whitespace, and between an ASCII letter and a punctuation mark."""
    _, offsets, data = pa.concat_arrays([texts.cast(pa.string())]).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    byte_classes = np.frombuffer(
        data.to_pybytes().translate(_BYTE_CLASS_TABLE), np.uint8, offsets[-1]
    )
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = (byte_classes[:-1] == _SPACE) | (
        (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _MARK)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets).astype(np.int32), words
    )
