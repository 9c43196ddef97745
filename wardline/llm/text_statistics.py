"""Document-level surface statistics for quality filtering in any language with whitespace-delimited words."""

import unicodedata
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wardline.llm.arrays import to_code_points, iter_decoded_texts

_LOWER, _UPPER, _DIGIT, _SPACE, _PAUSE, _SYMBOL = range(6)
_PAUSE_PUNCTUATION = ".,;:"
_SENTENCE_TERMINATORS = (".", "?", '"')
# Code points beyond the lookup table (mostly emoji) are clipped to its last entry, which is classified as a symbol.
_CHAR_CLASS_TABLE_SIZE = 0x10000


class TextStatistics(NamedTuple):
    """Counts, means and ratios for one text. A mean or ratio is 0 when its denominator is 0."""

    words: float
    mean_word_length: float
    short_word_share: float
    distinct_word_share: float
    top_word_share: float
    repeated_triple_share: float
    letter_share: float
    capital_share: float
    digit_share: float
    pause_share: float
    symbol_share: float
    words_per_line: float
    repeated_line_share: float
    finished_line_share: float


def text_statistics(text: Column) -> Column:
    """Compute the ``TextStatistics`` of a non-null text column as a struct."""

    @arrow_udf(", ".join(f"{name} double" for name in TextStatistics._fields))
    def statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        char_classes = np.array(
            [
                _classify_character(chr(code_point))
                for code_point in range(_CHAR_CLASS_TABLE_SIZE)
            ],
            np.uint8,
        )
        for texts in batches:
            values = np.array(
                [
                    _compute_statistics(text, char_classes)
                    for text in iter_decoded_texts(texts)
                ],
                np.float64,
            )
            yield pa.StructArray.from_arrays(values.T.copy(), TextStatistics._fields)

    return statistics(text)


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    if character.isspace():
        return _SPACE
    return (
        _DIGIT
        if character.isdigit()
        else _PAUSE if character in _PAUSE_PUNCTUATION else _SYMBOL
    )


def _compute_statistics(text: str, char_classes: np.ndarray) -> TextStatistics:
    class_counts = np.bincount(
        char_classes.take(to_code_points(text), mode="clip"), minlength=_SYMBOL + 1
    ).tolist()
    words = text.split()
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    word_counts = Counter(words)
    num_trigrams = max(0, len(words) - 2)
    num_letters = class_counts[_LOWER] + class_counts[_UPPER]
    num_non_whitespace = len(text) - class_counts[_SPACE]
    return TextStatistics(
        words=len(words),
        mean_word_length=_safe_divide(num_non_whitespace, len(words)),
        short_word_share=_safe_divide(
            sum(count for word, count in word_counts.items() if len(word) <= 3),
            len(words),
        ),
        distinct_word_share=_safe_divide(len(word_counts), len(words)),
        top_word_share=_safe_divide(max(word_counts.values(), default=0), len(words)),
        repeated_triple_share=_safe_divide(
            num_trigrams - len(set(zip(words, words[1:], words[2:]))), num_trigrams
        ),
        letter_share=_safe_divide(num_letters, num_non_whitespace),
        capital_share=_safe_divide(class_counts[_UPPER], num_letters),
        digit_share=_safe_divide(class_counts[_DIGIT], num_non_whitespace),
        pause_share=_safe_divide(class_counts[_PAUSE], num_non_whitespace),
        symbol_share=_safe_divide(class_counts[_SYMBOL], num_non_whitespace),
        words_per_line=_safe_divide(len(words), len(lines)),
        repeated_line_share=_safe_divide(len(lines) - len(set(lines)), len(lines)),
        finished_line_share=_safe_divide(
            sum(line.endswith(_SENTENCE_TERMINATORS) for line in lines), len(lines)
        ),
    )


def _safe_divide(numerator: int, denominator: int) -> float:
    return numerator / denominator if denominator else 0.0
