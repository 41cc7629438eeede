"""Cheap document-level statistics that distinguish prose from lists, all-caps text, symbol noise and repetition."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tapledger.llm.arrays import (
    combine,
    is_run_start,
    lengths_to_offsets,
    lengths_to_segment_ids,
    iter_text_batches,
    sliding_reduce,
    split_words,
    to_utf8_bytes,
)

_CHARACTER_CLASSES = {
    "upper_case_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "punctuation_share": ".,;:?'\"()-",
    "symbol_share": "!#$%&*+/<=>@[\\]^_`{|}~",
    "line_break_share": "\n",
}

STATISTICS = (
    "n_words",
    "mean_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    *_CHARACTER_CLASSES,
)

# Short words are a proxy for function words in most languages.
_MAX_SHORT_WORD_LENGTH = 3


def text_statistics(text: Column | str) -> Column:
    """Return a struct column with one double field per name in ``STATISTICS``. All are 0 for null or empty text."""

    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def compute_statistics(texts: pa.Array) -> pa.Array:
        batch_stats = [
            _character_statistics(batch) | _word_statistics(batch)
            for _, batch in iter_text_batches(texts)
        ]
        columns = [
            np.concatenate([stats[name] for stats in batch_stats]).astype(float)
            for name in STATISTICS
        ]
        return pa.StructArray.from_arrays(columns, STATISTICS)

    return compute_statistics(text)


def _character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_utf8_bytes(texts)
    byte_counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    n_chars = np.maximum(pc.utf8_length(texts).to_numpy(), 1)
    return {
        name: byte_counts[:, list(chars.encode())].sum(axis=1) / n_chars
        for name, chars in _CHARACTER_CLASSES.items()
    }


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    doc_indices = lengths_to_segment_ids(words.counts)

    def average_by_doc(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[words.offsets]) / np.maximum(
            words.counts, 1
        )

    # Pack the document index into the high 32 bits so that keys match only for the same word in the same document.
    word_keys = doc_indices.astype(np.uint64) << np.uint64(32) | words.codes.astype(
        np.uint64
    )
    is_first = is_run_start(np.sort(word_keys))
    top_count = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_count,
        doc_indices[is_first],
        np.diff(np.flatnonzero(is_first), append=len(is_first)),
    )

    trigrams = sliding_reduce(word_keys, 3, combine)
    order = np.argsort(trigrams)
    is_duplicate = np.zeros(len(doc_indices), bool)
    is_duplicate[order] = ~is_run_start(trigrams[order])

    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    return {
        "n_words": words.counts,
        "mean_word_length": average_by_doc(lengths),
        "short_word_share": average_by_doc(lengths <= _MAX_SHORT_WORD_LENGTH),
        "distinct_word_share": average_by_doc(is_first),
        "top_word_share": top_count / np.maximum(words.counts, 1),
        "stutter_share": average_by_doc(~is_run_start(word_keys)),
        "repeated_trigram_share": average_by_doc(is_duplicate),
    }
