"""Predefined queries that apply one operator to a whole table and return per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from evenkeel.llm.byte_pairs import Vocabulary, decode_ids, encode_texts
from evenkeel.llm.decontamination import find_contamination
from evenkeel.llm.language_id import identify_languages, train_language_classifier
from evenkeel.llm.language_model import materialize_scores, train_ngram_model
from evenkeel.llm.line_dedup import remove_repeated_lines
from evenkeel.llm.packing import TRAINING_RUN, pack_documents
from evenkeel.llm.simhash import simhash_groups
from evenkeel.llm.tables import (
    read_benchmark,
    read_corpus_table,
    read_repartitioned_documents,
)
from evenkeel.llm.unigrams import unigram_scores
from evenkeel.llm.warc import read_archive, write_archive
from evenkeel.sources.folders import Folder, create_scratch_folder


def _in_fold(fold: int, num_folds: int) -> Column:
    doc_fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return doc_fold.eqNullSafe(fold).alias("held_out")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_repartitioned_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    classifier = train_language_classifier(docs.filter(~held_out))
    predictions = identify_languages(docs, classifier)
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with trigram and unigram models, holding out a tenth from training."""
    docs = read_repartitioned_documents(spark, data_dir)
    held_out = _in_fold(0, 10)
    train_docs = docs.filter(~held_out)
    baseline_scores = unigram_scores(docs, train_docs)
    scores = materialize_scores(docs, train_ngram_model(train_docs))
    baseline_columns = "n_tokens", "n_known", "train_tokens", "base_score"
    joined = scores.join(baseline_scores.hint("merge"), "doc").withColumn(
        "doc_id", col("doc.doc_id")
    )
    return joined.select("doc_id", held_out, *baseline_columns, "score", "perplexity")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line spans from each document."""
    cleaned = remove_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines", "removed_spans")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, including the matching spans and items."""
    docs = read_repartitioned_documents(spark, data_dir)
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, read_benchmark(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: Folder | None = None
) -> DataFrame:
    """Archive all pages to ``output/pages``, then read back each record's metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive = write_archive(
        pages, output or create_scratch_folder(spark, "archives"), "pages"
    )
    return read_archive(archive).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences that mix sources evenly and return each piece's position."""
    pieces = pack_documents(
        read_repartitioned_documents(spark, data_dir), min_run=TRAINING_RUN
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id among its near duplicates."""
    return simhash_groups(read_repartitioned_documents(spark, data_dir)).select(
        "doc.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = Vocabulary.read()
    docs = read_repartitioned_documents(spark, data_dir).select("doc_id", "text")
    return decode_ids(encode_texts(docs, vocabulary).drop("text"), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
