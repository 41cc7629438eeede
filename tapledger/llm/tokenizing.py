"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import json
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    iter_text_batches,
)

# Pre-tokenization regex for byte-level BPE.
_PRETOKENIZE_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 and up, in order.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# tiktoken becomes very slow or fails on huge unbroken runs of characters. Limiting the text length rules them out.
_MAX_FAST_CHARS = 100_000


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_length: int = 2048,
    id_type: str = "<u4",
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the ids into pieces of at most ``max_length`` tokens.

    Returns ``(doc_id, start, length, doc_tokens, ids)``, where ``ids`` holds raw integers of the NumPy dtype
    ``id_type``. ``tokenizer_file`` is a ``tokenizers`` JSON file, which is read on the driver and broadcast to the
    executors.

    Null or empty text produces only ``eos_id``, and texts are never truncated. Each row produces its own pieces, even
    if its id is null or duplicated. Other columns are ignored, and empty input produces an empty result.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if (
        max(Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1, eos_id)
        > np.iinfo(id_type).max
    ):
        raise ValueError(f"the ids do not fit the type {id_type}")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"]):
                token_ids = [
                    np.append(encoder.encode(text), eos_id).astype(id_type)
                    for text in texts.to_pylist()
                ]
                yield _split_into_pieces(batch["doc_id"][rows], token_ids, max_length)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: list[np.ndarray], max_length: int
) -> pa.RecordBatch:
    token_counts = np.array([len(ids) for ids in token_ids])
    n_pieces = -(-token_counts // max_length)
    doc_indices = lengths_to_segment_ids(n_pieces)
    starts = max_length * concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(token_counts[doc_indices] - starts, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[doc_indices],
            "ids": to_binary_array(
                np.concatenate(token_ids), lengths_to_offsets(lengths)
            ),
        }
    )


class Encoder:
    """Encode text using a ``tokenizers`` JSON definition, without adding special tokens.

    Plain byte-level BPE uses tiktoken, which produces the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._fast = _to_tiktoken(config) if _is_plain_byte_bpe(config) else None

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of ``text`` without truncation."""
        if (
            self._fast
            and len(text) <= _MAX_FAST_CHARS
            and not any(token in text for token in self._added_tokens)
        ):
            return self._fast.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the tokenizer only applies standard byte-level pre-tokenization and BPE merges in id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if model.get("type") != "BPE" or config["normalizer"] or any(unsupported_options):
        return False
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _to_tiktoken(config: dict) -> tiktoken.Encoding:
    remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
    codepoint_to_byte = {
        0x100 + index: byte for index, byte in enumerate(remapped_bytes)
    }
    added_token_ids = {token["id"] for token in config["added_tokens"]}
    vocabulary = config["model"]["vocab"].items()
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary
        if rank not in added_token_ids
    }
    return tiktoken.Encoding(
        "byte_bpe",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
