"""Detect and remove benchmark contamination in training documents, using only Spark expressions.

The hashes of the benchmark's word windows (n-grams) are broadcast, and every document window is looked up during
the scan. Candidate matches are then verified by comparing the actual words. Documents are never shuffled.

All functions lowercase A to Z and split words on non-alphanumeric ASCII characters. A benchmark item (``item_id``,
``text``) produces one window for every ``window`` consecutive words, or a single window if it is shorter. Null texts
have no words, and items without words produce no windows. Items with a null id still match but are omitted from
``item_ids``. Texts are scanned in full. Each document row is evaluated on its own text, even if its id is null or
duplicated, and duplicate items count once. Either input may be empty.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapledger.llm.bloom import BlockedBloomFilter
from tapledger.llm.corpus import null_as_empty
from tapledger.plans.joins import MeasuredTable
from tapledger.plans.lineage import materialize_and_count

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_SEPARATOR_CHARS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, spans, item_ids)`` for each document row. Other columns are ignored.

    ``spans`` holds the sorted, disjoint ``(start, end)`` word ranges covered by benchmark windows, ``n_hit`` is
    their total length, and ``item_ids`` holds the sorted ids of the matching benchmark items.
    """
    word_counts = docs.select(
        _document_key(), "doc_id", F.size(_words()).cast("long").alias("n_words")
    )
    joined = _summarize_contamination(docs, benchmark, window).join_to(
        word_counts, ["document"], "left"
    )
    return joined.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows that contain any benchmark window, preserving all columns."""
    contaminated = MeasuredTable(
        _match_windows(docs, benchmark, window, "left_semi")
        .select("document")
        .distinct()
    )
    return contaminated.join_to(
        _wrap_in_struct(docs), ["document"], "left_anti"
    ).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove contaminated words and their trailing separators from ``text``, preserving all rows and columns."""
    joined = _summarize_contamination(docs, benchmark, window).join_to(
        _wrap_in_struct(docs), ["document"], "left"
    )
    text, spans = F.col("row.text"), F.col("spans")
    cleaned = F.when(spans.isNull(), text).otherwise(_remove_word_spans(text, spans))
    return joined.select(F.col("row").withField("text", cleaned).alias("row")).select(
        "row.*"
    )


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions in the join."""
    return docs.select(_document_key(), F.struct("*").alias("row"))


def _words() -> Column:
    """Tokenize ``text``. A single ``translate`` lowercases and replaces separators, much faster than a regex."""
    spaces = " " * len(_SEPARATOR_CHARS)
    normalized = F.translate(
        null_as_empty("text"),
        string.ascii_uppercase + _SEPARATOR_CHARS,
        string.ascii_lowercase + spaces,
    )
    return F.array_remove(F.split(normalized, " "), "").alias("words")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        benchmark.select("item_id", _words())
        .filter(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", "start", window).alias("window"))
    )


def _build_document_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    # An outer explode keeps the optimizer from adding a filter that would split each text a second time.
    return (
        docs.select(_document_key(), _words())
        .select("*", F.posexplode_outer("words").alias("start", "word"))
        .select("*", F.explode(F.lit(lengths).cast("array<int>")).alias("length"))
        .filter(F.col("start") + F.col("length") <= F.size("words"))
        .select(
            "document",
            "start",
            F.slice("words", F.col("start") + 1, "length").alias("window"),
        )
    )


def _prefilter_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Keep windows whose hash may be in the benchmark. Use a Bloom filter if the hash set is too large to broadcast."""
    hashes = MeasuredTable(item_windows.select(F.xxhash64("window").alias("hash")))
    doc_windows = doc_windows.withColumn("hash", F.xxhash64("window"))
    if hashes.is_small:
        return hashes.join_to(doc_windows, ["hash"], "left_semi")
    return (
        BlockedBloomFilter(hashes.rows)
        .probe(doc_windows, "hash", "possible")
        .filter("possible")
    )


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, window: int, how: str
) -> DataFrame:
    """Return ``(document, start, window)`` for exact matches with the benchmark. An inner join adds ``item_id``."""
    item_windows = MeasuredTable(_build_benchmark_windows(benchmark, window))
    lengths = [
        row[0]
        for row in item_windows.rows.select(F.size("window")).distinct().collect()
    ]
    candidates = _prefilter_windows(
        _build_document_windows(docs, lengths), item_windows.rows
    )
    # A join with a large benchmark samples its input first, so materialize it to avoid rescanning the corpus.
    return item_windows.join_to(
        candidates if item_windows.is_small else materialize_and_count(candidates),
        ["window"],
        how,
    )


def _summarize_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> MeasuredTable:
    """Return ``(document, n_hit, spans, item_ids)`` for each contaminated document."""
    # Partial aggregation deduplicates matches from repeated document rows or benchmark items before the shuffle.
    matches = (
        _match_windows(docs, benchmark, window, "inner")
        .groupBy("document", "start", (F.col("start") + F.size("window")).alias("end"))
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    item_ids = F.array_distinct(F.flatten(F.collect_set("item_ids")))
    window_spec = Window.partitionBy("document").orderBy("start")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        matches.withColumn(
            "opens", F.coalesce(F.col("start") > previous_max_end, F.lit(True))
        )
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy("document", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            item_ids.alias("item_ids"),
        )
    )
    return MeasuredTable(
        spans.groupBy("document").agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            F.sort_array(item_ids).alias("item_ids"),
        )
    )


def _remove_word_spans(text: Column, spans: Column) -> Column:
    """Remove the given word ranges from the text."""
    clean_starts = F.array_prepend(spans["end"], 0)

    def concat_clean_tokens(tokens: Column) -> Column:
        clean_ends = F.array_append(spans["start"], F.size(tokens))
        clean_slices = F.zip_with(
            clean_starts,
            clean_ends,
            lambda start, end: F.slice(tokens, start + 1, end - start),
        )
        return F.array_join(F.flatten(clean_slices), "")

    # Bind the tokens to a lambda variable so that they are evaluated once rather than once per span.
    tokens = F.regexp_extract_all(text, F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    return F.concat(
        F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0),
        F.transform(F.array(tokens), concat_clean_tokens)[0],
    )
