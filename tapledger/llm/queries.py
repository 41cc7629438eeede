"""Queries that run each operator with its production settings on DataFrames or on the tables in a corpus folder.

Each query returns a report that can be compared across runs, with large outputs summarized as counts and digests.
Where a ``.sql`` file with the same name exists next to this module, it defines the equivalent query in DuckDB SQL.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.folders import create_scratch_folder
from tapledger.llm.chat_format import format_chats, parse_chat, extract_loss_texts
from tapledger.llm.corpus import null_as_empty, read_corpus_table
from tapledger.llm.decontamination import find_contamination
from tapledger.llm.digests import joined_sha256
from tapledger.llm.fingerprints import (
    compute_entropy_ranks,
    fingerprint,
    likeness,
    with_fingerprints,
)
from tapledger.llm.jaccard_join import find_near_duplicate_groups
from tapledger.llm.merkle import compute_root_from_proof, build_merkle_manifest
from tapledger.llm.packing import place_pieces
from tapledger.llm.personal_data import train_personal_data
from tapledger.llm.personal_data_patterns import CERTAIN_KINDS
from tapledger.llm.prefix_trie import build_prefix_trie
from tapledger.llm.quality import train_quality
from tapledger.llm.ranks import with_next_document
from tapledger.llm.repeated_passages import remove_repeated_passages
from tapledger.llm.sharding import write_shards
from tapledger.llm.tokenizing import tokenize_into_pieces, get_tokenizer_path
from tapledger.llm.toxicity import ToxicityModel, train_toxicity
from tapledger.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
N_SHARDS = 24
# Per-record overhead in addition to the text: the size of the id.
RECORD_BYTES = 8

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def personal_data_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's definite PII matches (counts by type and a digest) and all spans as ``kind:start:end``."""
    docs = read_corpus_table(spark, source, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.format_string(
                "%s:%d:%d", span["kind"], span["start"], span["end"]
            ),
        )
        return F.array_join(formatted, ",")

    detections = train_personal_data(docs).find(docs)
    return detections.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in CERTAIN_KINDS
        ],
        F.sha2(format_spans(filter_spans(*CERTAIN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passage_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's count of words in previously seen 20-grams, and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, source, "documents")
    )
    normalized_text = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packing_manifest(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document piece's token id checksum and its position in the packed 2,048-token sequences."""
    docs = read_corpus_table(spark, source, "documents")
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    return place_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality, holding out the labels for a third of the ids from training."""
    docs = read_corpus_table(spark, source, "documents")
    is_held_out = _in_fold(1, of=3)
    model = train_quality(
        docs, _read_training_labels(spark, source, "quality", is_held_out)
    )
    return _select_predictions(model.score(docs), is_held_out)


def near_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's near-duplicate group, using a Jaccard similarity threshold of 0.8 on 5-word shingles."""
    return find_near_duplicate_groups(read_corpus_table(spark, source, "documents"))


def url_report(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Report each page's host, path, matching rule and verdict, falling back to the blocklist if no rule matches."""
    return classify_urls(pages, blocklist, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "listed"
    )


def train_toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Train a toxicity model on a corpus, holding out the labels for a fifth of the ids."""
    labels = _read_training_labels(spark, source, "toxic", _in_fold(0, of=5))
    return train_toxicity(read_corpus_table(spark, source, "documents"), labels)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with the model from :func:`train_toxicity_model`."""
    scored = train_toxicity_model(spark, source).score(
        read_corpus_table(spark, source, "documents")
    )
    return _select_predictions(scored, _in_fold(0, of=5))


def chat_report(turns: DataFrame) -> DataFrame:
    """Report digests of each conversation's turns and loss span text, parsed back from its formatted text.

    SHA-256 cannot be computed in parallel, so unlike formatting, this needs each conversation's full text in one row.
    """
    loss_text = F.array_join(
        extract_loss_texts(F.col("text"), F.col("loss_spans")), ""
    ).alias("trained")
    parts = format_chats(turns).select(
        "conv_id", F.struct("part", "text", loss_text).alias("part")
    )
    sorted_parts = F.sort_array(F.collect_list("part"))
    concat_exprs = [
        F.array_join(sorted_parts[name], "").alias(name) for name in ("text", "trained")
    ]
    conversations = parts.groupBy("conv_id").agg(*concat_exprs)
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return conversations.withColumn("turns", parse_chat(F.col("text"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's count of words covered by benchmark 10-grams, and the benchmark items they match."""
    contamination = find_contamination(
        *(read_corpus_table(spark, source, name) for name in ("documents", "benchmark"))
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def fingerprint_report(
    docs: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Report each document's fingerprint similarity to an edited copy and to an unrelated one (next by descending id).

    ``edit_fn`` takes the text of a document and of the next document, and returns the edited text.
    """
    docs = docs.select("doc_id", null_as_empty("text").alias("text"))
    ranks = compute_entropy_ranks(docs)
    return (
        with_next_document(with_fingerprints(docs, ranks), "text", "fingerprint")
        .withColumn("edited", edit_fn(F.col("text"), F.col("next_text")))
        .withColumn("edited_fingerprint", fingerprint("edited", ranks))
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            "fingerprint",
            "edited_fingerprint",
            likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
            likeness("fingerprint", "next_fingerprint").alias("near_next"),
        )
    )


def shared_prefix_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Report each prefix trie node's metrics and a digest of the ids of the conversations that end at that node."""
    nodes, endings = build_prefix_trie(turns, conversations)
    node_key = ["conv_id", "depth"]
    member_ids_csv = F.array_join(F.col("members").cast("array<string>"), ",")
    digests = joined_sha256(endings, node_key, F.col("members")[0], member_ids_csv, ",")
    return nodes.join(digests, node_key, "left").select(
        *nodes.drop("n_tokens").columns,
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        "n_tokens",
    )


def manifest_audit(docs: DataFrame) -> DataFrame:
    """Report each document's Merkle manifest entry and whether the presented row passes its inclusion proof.

    ``presented_leaf`` is the leaf hash of the row to verify. If it is null, the document's own leaf hash is used.
    """
    manifest = build_merkle_manifest(docs, keep=["presented_leaf"])
    sibling_hashes = F.array_join(
        F.transform("proof", lambda step: F.concat(step["left"], step["right"])), ""
    )
    return manifest.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(sibling_hashes, 256).alias("proof_sha256"),
        compute_root_from_proof(
            F.coalesce("presented_leaf", "leaf"), F.col("proof")
        ).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def shard_listing(
    spark: SparkSession, source: str, *, out: str | None = None
) -> DataFrame:
    """Shuffle the documents into 24 shards under ``out`` and return each document's location in the output files.

    Shards are balanced by row count. Adding a shard redistributes rows across all shards, so ``grown_shard`` is null.
    """
    output_dir = out or create_scratch_folder(spark, "shards").path
    text_bytes = null_as_empty("text").cast("binary")
    return write_shards(
        read_corpus_table(spark, source, "documents"), output_dir, N_SHARDS
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _read_training_labels(
    spark: SparkSession, source: str, label_col: str, is_held_out: Column
) -> DataFrame:
    return (
        read_corpus_table(spark, source, "labels")
        .filter(~is_held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _select_predictions(scored: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
