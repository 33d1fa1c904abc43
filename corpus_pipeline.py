"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the corpus data directory. All stages except
the last preserve the input columns and update ``n_chars`` wherever the text changed. A null or empty text passes
through every stage and is packed as a single end-of-document token. Empty input produces empty output. See each
operator's docstring for how it handles null ids, duplicate rows and ties.

Stages that stream text to Python workers cap the session's Arrow batch size; only :func:`run` restores the setting.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.llm.decontamination import decontaminate
from lockstep.llm.expressions import covered
from lockstep.llm.jaccard_join import drop_near_duplicates
from lockstep.llm.packing import pack_documents
from lockstep.llm.queries import END_OF_DOCUMENT_ID, PRIVACY_POLICY, TOKENIZER_FILE
from lockstep.llm.sanitising import sanitise
from lockstep.llm.tables import read_corpus_table
from lockstep.llm.tokenizing import read_tokenizer
from lockstep.llm.toxicity import train_toxicity_model
from lockstep.session import setting
from lockstep.sources.folders import WorkFolder

# A task holds several off-heap copies of each Arrow batch, and Spark's default allows batches of up to 64 MB.
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled corpus and drop the documents it flags as toxic."""
    spark.conf.set(*ARROW_BATCH_BYTES_CONF)
    corpus, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return (
        train_toxicity_model(corpus, labels)
        .assess(_wrap_documents(docs))
        .filter("not toxicity.toxic")
        .select("document.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from each document and drop fully contaminated documents."""
    spark.conf.set(*ARROW_BATCH_BYTES_CONF)
    annotated_df = decontaminate(
        _wrap_documents(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    not_fully_contaminated = covered("contamination.spans") < F.greatest(
        "contamination.n_words", F.lit(1)
    )
    return _unwrap_with_text(
        annotated_df.filter(not_fully_contaminated), F.col("contamination.clean_text")
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact addresses, card numbers and phone numbers, and generalise or remove words that could reveal them."""
    return _unwrap_with_text(
        sanitise(_wrap_documents(docs), PRIVACY_POLICY), F.col("pii.clean_text")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a sequence of at most 1,024 tokens."""
    spark.conf.set(*ARROW_BATCH_BYTES_CONF)
    return pack_documents(docs, read_tokenizer(TOKENIZER_FILE), END_OF_DOCUMENT_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("pii", remove_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each to the shared directory and keeping only the final output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        with setting(spark, *ARROW_BATCH_BYTES_CONF):
            result, stage_dir = stage(spark, docs, sf_dir), WorkFolder(spark, name)
            result.write.parquet((stage_dir / "rows").path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(result.schema).parquet((stage_dir / "rows").path)
        previous_dir = stage_dir
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct alongside ``text`` to avoid name collisions with operator columns."""
    return docs.select(F.struct("*").alias("document"), "text")


def _unwrap_with_text(wrapped_df: DataFrame, text: Column) -> DataFrame:
    document = F.col("document")
    schema = wrapped_df.schema["document"].dataType
    updated = document.withField("text", text)
    if "n_chars" in schema.names:
        updated = updated.withField(
            "n_chars", F.length(text).cast(schema["n_chars"].dataType)
        )
    return wrapped_df.select(
        F.when(text != document["text"], updated).otherwise(document).alias("new")
    ).select("new.*")
