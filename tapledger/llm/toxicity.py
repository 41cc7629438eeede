"""Toxicity scoring based on compression distance.

One Zstandard dictionary is trained on toxic text and one on non-toxic text. A window of words that compresses
better with the toxic dictionary resembles toxic text; the number of bytes saved is its compression *gain*.

Toxic and non-toxic documents share most of their vocabulary, so dictionaries of each class's most frequent content
would differ mostly by noise. Each dictionary therefore contains only terms that are far more frequent in its class.
A term is a word or its stem, encoded as an 8-byte hash so that it cannot match a substring of another word.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.llm.arrays import (
    hash_strings,
    is_run_start,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    iter_text_batches,
    split_words,
)
from tapledger.llm.corpus import sample_labelled_documents, sigmoid
from tapledger.llm.logistic import fit_logistic
from tapledger.plans.lineage import materialize

WINDOW_WORDS = 32
STEM_LETTERS = 5
# Minimum lift over the other class, and minimum log-likelihood ratio, for a term to be included in a dictionary.
MIN_LIFT = 16
MIN_LOG_LIKELIHOOD = 6.0

_TERMS_PER_WORD = 2
# Zero padding on both sides keeps a window compressible, so Zstandard never falls back to a raw block.
_MARGIN_TERMS = 3
# Compressed sizes are rounded to whole bytes, so the same content can differ by this much between dictionaries.
_ROUNDING_BYTES = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A pair of compression dictionaries and their calibration parameters.

    ``allowance`` bytes are subtracted from each window's gain. A document's evidence is the maximum sum over any run
    of consecutive windows, so a toxic passage is not diluted by the non-toxic text around it. The log odds are
    ``intercept + slope * ln(1 + evidence)``.
    """

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    allowance: float = 0.0
    intercept: float = -3.0
    slope: float = 1.5

    def window_gains(self, text: Column | str) -> Column:
        """Return the bytes saved per window by the toxic dictionary relative to the non-toxic one."""
        dictionaries = self.ordinary_dictionary, self.toxic_dictionary

        @F.arrow_udf("array<int>")
        def compute_gains(texts: pa.Array) -> pa.Array:
            compressors = [
                _create_compressor(dictionary) for dictionary in dictionaries
            ]
            return pa.concat_arrays(
                [
                    _compute_compression_gains(batch, *compressors)
                    for _, batch in iter_text_batches(texts)
                ]
            )

        return compute_gains(text)

    def evidence(self, gains: Column) -> Column:
        """Return the maximum subarray sum of the gains, after subtracting the allowance from each."""

        def accumulate(acc: Column, gain: Column) -> Column:
            running_sum = F.greatest(acc["run"] + gain - self.allowance, F.lit(0.0))
            return F.struct(
                running_sum.alias("run"),
                F.greatest(acc["best"], running_sum).alias("best"),
            )

        return F.aggregate(
            gains,
            F.struct(F.lit(0.0).alias("run"), F.lit(0.0).alias("best")),
            accumulate,
        )["best"]

    def toxicity(self, text: Column | str) -> Column:
        """Return the toxicity score of a text, from 0 to 1."""
        return sigmoid(
            self.intercept
            + self.slope * F.log1p(self.evidence(self.window_gains(text)))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column.

        Each row is scored independently on its full text, so duplicate rows and ids have no effect. Null or empty
        text has zero evidence, and empty input returns an empty DataFrame.
        """
        return docs.withColumn("score", self.toxicity("text"))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, preserving all columns."""
        return docs.filter(self.toxicity("text") < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents that have a ``label`` in ``labels`` (1 for toxic).

    Calibration uses a holdout of one third of the examples, with dictionaries built from the rest. The final
    dictionaries are built from all examples. A dictionary that exceeds ``max_terms`` is truncated to its top terms,
    with a warning. Texts are deduplicated and null labels are ignored. If either class is missing, the dictionaries
    are empty and all texts get the same score.
    """
    examples = (
        sample_labelled_documents(docs, labels, max_examples)
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    examples = materialize(
        examples.withColumn("calibrates", F.pmod(F.xxhash64("text"), F.lit(3)) == 0)
    )
    group_sizes = examples.groupBy("label", "calibrates").count().collect()
    doc_freqs = materialize(_count_document_frequencies(examples))

    def build_dictionaries(*splits: bool) -> dict[str, bytes]:
        n_ordinary, n_toxic = (
            sum(
                size
                for label, is_holdout, size in group_sizes
                if label == class_label and is_holdout in splits
            )
            for class_label in (0, 1)
        )
        ordinary_freq, toxic_freq = (
            sum(F.col(_count_column_name(class_label, split)) for split in splits)
            for class_label in (0, 1)
        )
        return {
            "toxic_dictionary": _build_dictionary(
                doc_freqs, toxic_freq, n_toxic, ordinary_freq, n_ordinary, max_terms
            ),
            "ordinary_dictionary": _build_dictionary(
                doc_freqs, ordinary_freq, n_ordinary, toxic_freq, n_toxic, max_terms
            ),
        }

    calibrated_model = _calibrate(
        ToxicityModel(**build_dictionaries(False)), examples.filter("calibrates")
    )
    return replace(calibrated_model, **build_dictionaries(False, True))


def _count_column_name(label: int, is_holdout: bool) -> str:
    return f"n_{label}_{is_holdout}"


def _count_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count document frequencies by label and split, for terms that occur in more than one document."""
    groups = [(label, is_holdout) for label in (0, 1) for is_holdout in (False, True)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_batches(batch["text"]):
                terms, n_words = _encode_terms(texts)
                encoded = pa.array(terms.ravel().view(np.int64)).dictionary_encode()
                doc_ids = lengths_to_segment_ids(_TERMS_PER_WORD * n_words)
                term_doc_keys = np.sort(
                    encoded.indices.to_numpy() * np.int64(len(texts)) + doc_ids
                )
                term_idx, doc_idx = np.divmod(
                    term_doc_keys[is_run_start(term_doc_keys)], len(texts)
                )
                group_ids = batch["cell"][row_slice].to_numpy()[doc_idx]
                counts = [
                    np.bincount(
                        term_idx[group_ids == group_id],
                        minlength=len(encoded.dictionary),
                    )
                    for group_id in range(4)
                ]
                yield pa.record_batch(
                    [encoded.dictionary, *counts], ["term", *count_columns]
                )

    count_columns = [_count_column_name(*group) for group in groups]
    tagged_examples = examples.select(
        "text", (2 * F.col("label") + F.col("calibrates").cast("int")).alias("cell")
    )
    partial_counts = tagged_examples.mapInArrow(
        count_partition, ", ".join(f"{name} long" for name in ("term", *count_columns))
    )
    return (
        partial_counts.groupBy("term")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .filter(sum(map(F.col, count_columns)) > 1)
    )


def _build_dictionary(
    doc_freqs: DataFrame,
    target_freq: Column,
    n_target: int,
    other_freq: Column,
    n_other: int,
    max_terms: int,
) -> bytes:
    """Build a dictionary of the target class's most discriminative terms from document frequencies and class sizes."""
    if not (n_target and n_other):
        return b""

    def log_likelihood_term(observed: Column, class_size: int) -> Column:
        return F.when(
            observed > 0,
            observed
            * F.log(
                observed
                * (n_target + n_other)
                / ((target_freq + other_freq) * class_size)
            ),
        ).otherwise(0.0)

    top_terms = (
        doc_freqs.filter(target_freq * n_other > MIN_LIFT * other_freq * n_target)
        .select(
            "term",
            (
                log_likelihood_term(target_freq, n_target)
                + log_likelihood_term(other_freq, n_other)
            ).alias("log_likelihood"),
        )
        .filter(F.col("log_likelihood") >= MIN_LOG_LIKELIHOOD)
        .orderBy(F.desc("log_likelihood"), "term")
        .take(max_terms + 1)
    )
    if len(top_terms) > max_terms:
        warnings.warn(
            f"a dictionary was cut to its best {max_terms} terms; raise max_terms to keep all",
            stacklevel=2,
        )
    # Zstandard matches most reliably at the end of a dictionary, so put the highest-scoring terms last.
    return np.array(
        [row.term for row in reversed(top_terms[:max_terms])], "<i8"
    ).tobytes()


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    gains = materialize(
        examples.select("label", model.window_gains("text").alias("gains"))
    )
    mean_gains = dict(
        gains.select("label", F.explode("gains").alias("gain"))
        .groupBy("label")
        .avg("gain")
        .collect()
    )
    if len(mean_gains) < 2:
        return model
    # Set the allowance above the non-toxic mean so that random matches do not accumulate in long texts.
    model = replace(
        model, allowance=max(0.8 * mean_gains[0] + 0.2 * mean_gains[1], 0.0)
    )
    evidence_counts = (
        gains.groupBy(model.evidence(F.col("gains")).alias("evidence"), "label")
        .count()
        .collect()
    )
    evidence, targets, counts = np.array(sorted(evidence_counts), float).T
    features = np.column_stack([np.ones(len(evidence_counts)), np.log1p(evidence)])
    intercept, slope = fit_logistic(
        features, targets, counts, np.array([model.intercept, model.slope])
    ).tolist()
    return replace(model, intercept=intercept, slope=slope)


def _encode_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each word and its stem, ignoring case and punctuation, and the word count per text."""
    words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pN]+", ""
    )
    stems = pc.utf8_slice_codeunits(normalized, 0, STEM_LETTERS).dictionary_encode()
    terms = np.column_stack(
        [
            hash_strings(normalized)[0],
            hash_strings(stems.dictionary)[1][stems.indices.to_numpy()],
        ]
    )
    return terms[words.codes], words.counts


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        window_log=20,
        hash_log=17,
        chain_log=16,
        search_log=1,
        min_match=6,
    )
    # Pad with zeros because the compressor does not index the last bytes of a dictionary.
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary + bytes(16), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=parameters)


def _compute_compression_gains(
    texts: pa.Array,
    ordinary_compressor: zstandard.ZstdCompressor,
    toxic_compressor: zstandard.ZstdCompressor,
) -> pa.Array:
    terms, n_words = _encode_terms(texts)
    window_offsets = lengths_to_offsets(-(-n_words // WINDOW_WORDS))
    padded_terms = np.zeros(
        (window_offsets[-1] * WINDOW_WORDS, _TERMS_PER_WORD), np.uint64
    )
    padded_terms[concat_ranges(window_offsets[:-1] * WINDOW_WORDS, n_words)] = terms
    windows = np.pad(
        padded_terms.reshape(-1, WINDOW_WORDS * _TERMS_PER_WORD),
        [(0, 0), (_MARGIN_TERMS, _MARGIN_TERMS)],
    )
    gains = np.array(
        [
            len(ordinary_compressor.compress(window))
            - len(toxic_compressor.compress(window))
            for window in windows
        ],
        np.int32,
    )
    gains[np.abs(gains) <= _ROUNDING_BYTES] = 0
    return pa.ListArray.from_arrays(window_offsets.astype(np.int32), gains)
