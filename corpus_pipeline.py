"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
but the last preserve their input columns. Every stage returns an empty DataFrame when its input
is empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from evenkeel.llm.batches import pack_row
from evenkeel.llm.decontamination import find_contamination
from evenkeel.llm.language_id import identify_languages, train_language_classifier
from evenkeel.llm.line_dedup import remove_repeated_lines
from evenkeel.llm.packing import TRAINING_RUN, pack_documents
from evenkeel.llm.simhash import drop_near_duplicates
from evenkeel.llm.tables import read_benchmark
from evenkeel.sources.folders import Folder, create_scratch_folder
from evenkeel.sources.tables import repartition_small_scan


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Copy all columns into a ``row`` struct so that operator outputs cannot overwrite them."""
    return docs.select("doc_id", "text", pack_row())


def _repartition_docs(docs: DataFrame) -> DataFrame:
    return repartition_small_scan(docs, "doc_id")


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the ``lang`` labels and drop the documents it rejects.

    Documents whose text is null or has no letters are dropped. A missing label alone does not
    drop a document. If none is labeled, classification is skipped and all with a letter are kept.
    """
    classifier = train_language_classifier(docs)
    if not classifier.is_trained:
        return docs.filter(col("text").rlike(r"\p{L}"))
    classified = identify_languages(_nest_columns(_repartition_docs(docs)), classifier)
    return classified.filter("NOT rejected").select("row.*")


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first, and drop documents that become blank.

    ``n_chars`` is recomputed for modified text. Documents with no removed lines are unchanged.
    """
    deduplicated = remove_repeated_lines(_nest_columns(docs))
    is_unchanged = col("removed_lines") == 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
        row = row.withField("n_chars", n_chars)
    filtered_docs = deduplicated.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_docs.select(row.alias("row")).select("row.*")


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of SimHash near duplicates."""
    return drop_near_duplicates(
        _repartition_docs(docs), shingle_words=3, max_distance=2
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark. Rows with null text are kept.

    The whole document is dropped because text around a leaked question often contains the answer.
    """
    flagged = find_contamination(
        _nest_columns(_repartition_docs(docs)), read_benchmark(spark, sf_dir)
    )
    return flagged.filter("NOT contaminated").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments packed into 1,024-token sequences; see `pack_documents`."""
    segments = pack_documents(_repartition_docs(docs), min_run=TRAINING_RUN)
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: Folder | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments.

    Each stage is published as a Parquet table in ``output``, by default a new scratch folder. An
    interrupted run resumes after the last stage published there.
    """
    output = output or create_scratch_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        if not (output / name).exists():
            with output.publish(name) as staging_dir:
                (staging_dir / "rows").write(stage(spark, docs, sf_dir))
        docs = (output / name / "rows").read()
    return docs
