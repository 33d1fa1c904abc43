"""Reports that run the operators over a whole corpus. Each takes a SparkSession and the corpus data directory.

Reports contain digests instead of full text, so two runs or two versions of a corpus are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.llm.decontamination import decontaminate
from lockstep.llm.expressions import covered, or_empty
from lockstep.llm.jaccard_join import link_similar_documents
from lockstep.llm.packing import pack_documents
from lockstep.llm.personal_data import DEFAULT_DETECTORS
from lockstep.llm.sanitising import WORD_SHAPES, PrivacyPolicy, sanitise
from lockstep.llm.substring_dedup import remove_repeated_windows
from lockstep.llm.suffix_dedup import remove_repeated_strings
from lockstep.llm.tables import read_corpus_table
from lockstep.llm.tokenizing import read_tokenizer
from lockstep.llm.toxicity import train_toxicity_model

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
PRIVACY_POLICY = PrivacyPolicy(shapes=WORD_SHAPES)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed from each document by deduplicating 35-word passages that also occur elsewhere."""
    deduplicated = remove_repeated_windows(_read_documents(spark, data_dir), window=35)
    normalized_text = F.array_join(
        F.array_remove(F.split(or_empty("text"), r"\s+"), ""), " "
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_words", covered("removed").alias("n_removed"), digest, "removed"
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed from each document by deduplicating 100-byte substrings seen earlier in the corpus."""
    return remove_repeated_strings(_read_documents(spark, data_dir), length=100).select(
        "doc_id",
        F.octet_length(or_empty("text")).cast("long").alias("n_bytes"),
        covered("removed").alias("n_removed"),
        _array_size(F.col("removed")).alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "removed",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are in a 10-gram shared with a benchmark item, and which items match."""
    annotated = decontaminate(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
        window=10,
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return annotated.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        covered("spans").alias("n_hit"),
        _array_size(F.col("item_ids")).alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is toxic, and its expected severity (0 = clean, 1 = mild, 2 = severe)."""
    documents = _read_documents(spark, data_dir)
    model = train_toxicity_model(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    return model.assess(documents).select("doc_id", "toxicity.*")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clusters of documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return link_similar_documents(
        _read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece after packing the corpus into 1,024-token sequences."""
    pieces = pack_documents(
        _read_documents(spark, data_dir),
        read_tokenizer(TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
        capacity=1024,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of email and IP addresses, card and phone numbers, and words that could reveal them."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii.spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    kinds = [detector.kind for detector in DEFAULT_DETECTORS]
    return sanitise(_read_documents(spark, data_dir), PRIVACY_POLICY).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("pii.spans")).alias("spans"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _array_size(values: Column) -> Column:
    return F.size(values).cast("long")
