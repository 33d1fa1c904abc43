import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from lockstep.llm.ordinal import SparseRows, fit_ordinal
from lockstep.llm.toxicity import train_toxicity_model
from lockstep.sources.small import create_small_df
from tests.llm.corpora import make_edge_case_documents, words

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insults keyed by severity grade, from mild to severe.
INSULTS = {
    0: [],
    1: ["grumph"],
    3: ["grumph", "snarkle"],
    4: ["grumph", "snarkle", "vexwort"],
}


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([1.5, -1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    features = rng.normal(size=(20_000, 3)) * (rng.random((20_000, 3)) < 0.6)
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_ordinal(
        SparseRows(*features.nonzero(), features[features.nonzero()], features.shape),
        grades,
        penalty=0.01,
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.06
    )


def test_predicted_severity_matches_held_out_grades(spark, table):
    rng = random.Random(0)
    grades = rng.choices(list(INSULTS), [5, 1, 1, 1], k=900)
    rows = [
        (doc_id, " ".join([*words(rng, 40), *INSULTS[grade]]))
        for doc_id, grade in enumerate(grades)
    ]
    labels = [
        *enumerate(grades[:700]),
        (0, None),
        (None, 4),
        (1, -1),
        (2, 0),
        (10**6, 1),
    ]
    model = train_toxicity_model(
        table([*rows, rows[3], (4, None)]),
        create_small_df(spark, labels, LABELS_SCHEMA),
    )
    predictions = (
        model.assess(table(rows[700:])).select("doc_id", "toxicity.*").collect()
    )
    assert np.mean([row.grade == grades[row.doc_id] for row in predictions]) > 0.95
    assert (
        np.mean([abs(row.severity - grades[row.doc_id]) for row in predictions]) < 0.15
    )

    edge_case_predictions = model.assess(table(make_edge_case_documents())).collect()
    assert len(edge_case_predictions) == len(make_edge_case_documents()) and not any(
        row.toxicity.toxic for row in edge_case_predictions
    )
    assert {tuple(row.toxicity) for row in edge_case_predictions if not row.text} == {
        (0.0, 0, 0.0, False)
    }
    assert model.assess(table([])).collect() == []


def test_distinguishes_toxic_stem_from_similar_benign_stem_with_unseen_suffixes(
    spark, table
):
    rng = random.Random(0)
    stems = ["snarkl" if doc_id % 5 == 0 else "snared" for doc_id in range(500)]
    suffixes = ("".join(rng.choices("abcdefgh", k=6)) for _ in stems)
    rows = list(
        enumerate(
            " ".join([*words(rng, 40), stem + suffix])
            for stem, suffix in zip(stems, suffixes)
        )
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    model = train_toxicity_model(
        table(rows), create_small_df(spark, labels, LABELS_SCHEMA)
    )
    flagged = model.assess(table(rows[400:])).filter("toxicity.toxic").collect()
    assert sorted(row.doc_id for row in flagged) == list(range(400, 500, 5))


def test_detects_toxic_passage_at_any_position_in_long_document(spark, table):
    rng = random.Random(0)
    toxic_words = INSULTS[4] * 2
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    rows = [
        (doc_id, " ".join([*words(rng, 150), *toxic_words * toxic]))
        for doc_id, toxic in labels
    ]
    model = train_toxicity_model(
        table(rows), create_small_df(spark, labels, LABELS_SCHEMA)
    )
    clean_words = words(rng, 6_030)
    positions = [0, 197, 3_000, 6_030]
    long_docs = [
        (-1, " ".join(clean_words)),
        *(
            (pos, " ".join([*clean_words[:pos], *toxic_words, *clean_words[pos:]]))
            for pos in positions
        ),
    ]
    assert (
        sorted(
            row.doc_id
            for row in model.assess(table(long_docs)).filter("toxicity.toxic").collect()
        )
        == positions
    )


def test_detects_every_insult_in_large_vocabulary(spark, table):
    rng = random.Random(0)
    # Random strings serve as synthetic insults.
    insults = ["".join(rng.choices("cdfghjqvwx", k=9)) for _ in range(1_500)]
    toxic_passages = [[insult] * 3 for insult in insults]
    injected_passages = [*toxic_passages * 3, *[[]] * 9_000]
    train_rows = [
        (doc_id, " ".join([*words(rng, 30), *passage]))
        for doc_id, passage in enumerate(injected_passages)
    ]
    labels = [
        (doc_id, int(bool(passage))) for doc_id, passage in enumerate(injected_passages)
    ]
    model = train_toxicity_model(
        table(train_rows), create_small_df(spark, labels, LABELS_SCHEMA)
    )
    test_rows = [
        (doc_id, " ".join([*words(rng, 30), *passage]))
        for doc_id, passage in enumerate([*toxic_passages, *[[]] * 50])
    ]
    flagged = model.assess(table(test_rows)).filter("toxicity.toxic").collect()
    assert sorted(row.doc_id for row in flagged) == list(range(len(toxic_passages)))


@pytest.mark.parametrize(("tables", "least_recall"), [("sf0.01", 0.8), ("sf0.1", 0.9)])
def test_recall_and_false_positive_rate_on_held_out_corpus(spark, tables, least_recall):
    data_dir = Path(os.environ["TEST_DATA_DIR"], tables)
    docs_df, labels_df = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    model = train_toxicity_model(docs_df, labels_df.filter(~is_held_out))
    predictions = model.assess(
        docs_df.join(labels_df.filter(is_held_out), "doc_id")
    ).collect()
    assert list(model.grades) == [0, 1, 2]
    assert (
        np.mean([row.toxicity.toxic for row in predictions if row.toxic])
        >= least_recall
    )
    assert np.mean([row.toxicity.toxic for row in predictions if not row.toxic]) <= 0.02


@pytest.mark.parametrize(
    ("labels", "severity"), [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 2), (2, 2)], 2)]
)
def test_handles_empty_or_single_class_labels(spark, table, labels, severity):
    docs_df = table([(1, "some words"), (2, "more words")])
    model = train_toxicity_model(docs_df, create_small_df(spark, labels, LABELS_SCHEMA))
    assert {
        (row.toxicity.severity, row.toxicity.toxic)
        for row in model.assess(docs_df).collect()
    } == {(severity, severity > 0)}
