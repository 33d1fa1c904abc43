"""The toxic term, email address and benchmark item in this module are synthetic test data."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lockstep.llm.tokenizing import read_tokenizer
from tests.llm.corpora import apply_random_edits, make_edge_case_documents, words

RNG = random.Random(5)
CLEAN_DOCS = {doc_id: " ".join(words(RNG, 120)) for doc_id in range(5_000, 5_060)}
TOXIC_DOCS = {
    doc_id: " ".join([*words(RNG, 100), "snarkle", "snarkle"])
    for doc_id in range(6_000, 6_020)
}
BENCHMARK_ITEM = "which of these four rivers runs longest before it meets the sea"
INJECTED_DOCS = {
    7_000: CLEAN_DOCS[5_001],
    7_001: " ".join(apply_random_edits(RNG, CLEAN_DOCS[5_002].split(), 1)),
    7_002: f"before {BENCHMARK_ITEM} after",
    7_003: BENCHMARK_ITEM.upper(),
    7_004: "ka zq@mail.example lo",
}
SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS
    labelled_ids = [*list(CLEAN_DOCS)[:45], *list(TOXIC_DOCS)[:15]]
    pq.write_table(
        pa.table([list(texts), list(texts.values())], schema=SCHEMA),
        data_dir / "documents.parquet",
    )
    labels = pa.table(
        {
            "doc_id": labelled_ids,
            "toxic": [int(doc_id in TOXIC_DOCS) for doc_id in labelled_ids],
        }
    )
    pq.write_table(labels, data_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_packed_tokens_decode_to_cleaned_documents(spark, corpus_dir):
    ids_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_str(read_tokenizer(corpus_pipeline.TOKENIZER_FILE))
    for piece in sorted(corpus_pipeline.run(spark, corpus_dir).collect()):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert texts == CLEAN_DOCS | {7_002: "before  after", 7_004: "ka [EMAIL] lo"}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_and_edge_case_rows(
    spark, table, corpus_dir, name, stage
):
    rows = [*make_edge_case_documents(), *INJECTED_DOCS.items()]
    docs_df = table(rows).withColumn("n_chars", F.length("text").cast("long"))
    result_df = stage(spark, docs_df, corpus_dir)
    output_rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes and all(
        set(row[2:-1]) == {"extra"} for row in output_rows
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in output_rows
    )
    assert sum(not row.text for row in output_rows) == sum(not text for _, text in rows)
    assert max(row.n_chars or 0 for row in output_rows) == max(
        len(text or "") for _, text in rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, table, corpus_dir, name, stage):
    assert stage(spark, table([]), corpus_dir).collect() == []
