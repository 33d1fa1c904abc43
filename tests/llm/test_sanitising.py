"""All names, addresses and numbers in this module are synthetic test data."""

import math
import random

import pytest

from lockstep.llm.personal_data import DEFAULT_DETECTORS, make_topic_detector
from lockstep.llm.sanitising import WORD_SHAPES, PrivacyPolicy, sanitise
from tests.llm import brute_force
from tests.llm.corpora import assert_same_rows, make_edge_case_documents

CARD_NUMBER = "4111 1111-1111 1111"
TEXT_FRAGMENTS = [
    CARD_NUMBER,
    "a@b.c",
    "x.y@z",
    "1.2.3.4",
    "0255.1.1.256",
    "+1 (555) 010-2030",
    *"@._-+ 09é🙂\n",
    "12",
    "\ufeff",
    "w",
]
FILLER_DOCS = [
    (100 + i, f"please write to me or ask the nurse about drug number{i}")
    for i in range(200)
]


def collect_clean_texts(docs_df, policy=PrivacyPolicy()):
    return {
        row.doc_id: row.pii.clean_text for row in sanitise(docs_df, policy).collect()
    }


def test_pii_detection_and_redaction_match_brute_force(table):
    rng = random.Random(0)
    rows = [
        *make_edge_case_documents(),
        *(
            (5000 + i, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))))
            for i in range(1500)
        ),
    ]
    rows += [
        (None, "a@b.c_d@e.f"),
        (None, "a@b.c_d@e.f"),
        (1, "é 1.2.3.4 " * 4_000),
        (2, "7 " * 30_000),
    ]
    actual = sanitise(table(rows)).collect()
    entities = [
        (
            row.doc_id,
            row.row,
            row.text,
            [span[:3] for span in row.pii.spans if span.kind != "term"],
        )
        for row in actual
    ]
    assert_same_rows(
        entities,
        [(doc_id, "extra", text, brute_force.find_pii(text)) for doc_id, text in rows],
    )
    for row in actual:
        expected_parts, covered_end = [], 0
        for span in sorted(
            row.pii.spans, key=lambda span: (span.start, -span.end, span.kind)
        ):
            expected_parts += [row.text[covered_end : span.start], span.replacement] * (
                span.start >= covered_end
            )
            covered_end = max(covered_end, span.end)
        assert row.pii.clean_text == (
            row.text and "".join([*expected_parts, row.text[covered_end:]])
        )
        assert bool(row.pii.spans) == bool(brute_force.find_pii(row.text))


def test_long_inputs_avoid_quadratic_time_and_stack_overflow(table):
    rows = [
        (1, "a" * 1_000_000 + " @"),
        (2, "1" * 1_000_000),
        (3, "a@b" + ".c" * 300_000),
    ]
    assert collect_clean_texts(table(rows)) == {**dict(rows), 3: "[EMAIL]"}


def test_redacts_name_that_only_cooccurs_with_email(table):
    text = "Zorvath, please write to me or ask the nurse about drug: Zorvath zq@mail.example"
    cleaned = collect_clean_texts(table([(1, text), *FILLER_DOCS]))
    assert cleaned == {
        **dict(FILLER_DOCS),
        1: text.replace("Zorvath", "[REDACTED]").replace("zq@mail.example", "[EMAIL]"),
    }


@pytest.mark.parametrize(
    ("margin", "expected"), [(-0.001, "[REDACTED] [EMAIL]"), (0.001, "Quill [EMAIL]")]
)
def test_threshold_is_fraction_of_entity_information_content(table, margin, expected):
    rows = [
        (1, "Quill q@x.example"),
        (2, "quill Q@x.example"),
        (3, "q@x.example"),
        *((4, "quill"),) * 3,
        *FILLER_DOCS,
    ]
    disclosure = math.log(2 / 5 / (3 / len(rows))) / -math.log(3 / len(rows))
    cleaned = collect_clean_texts(
        table(rows), PrivacyPolicy(threshold=disclosure + margin)
    )
    assert (cleaned[1], cleaned[4]) == (expected, "quill")


def test_redacts_distant_name_that_cooccurs_with_email_in_distinct_texts(table):
    text = "Zorvath, please write to me or ask the nurse about zq@mail.example"
    duplicated_text = (
        "Quibble, please write to me or ask the nurse about other@mail.example"
    )
    docs_df = table(
        [
            (1, text),
            (2, f"Oneoff {text}"),
            (3, duplicated_text),
            (4, duplicated_text),
            *FILLER_DOCS,
        ]
    )
    pii_by_doc = {row.doc_id: row.pii for row in sanitise(docs_df).collect()}
    expected = "[REDACTED], please write to me or ask the nurse about [EMAIL]"
    assert (pii_by_doc[1].clean_text, pii_by_doc[2].clean_text) == (
        expected,
        f"Oneoff {expected}",
    )
    assert [span.kind for span in pii_by_doc[1].spans] == ["email", "term"]
    assert (
        pii_by_doc[3].clean_text.startswith("Quibble")
        and collect_clean_texts(docs_df, PrivacyPolicy(support=1))[3] == expected
    )


def test_distant_occurrences_count_towards_disclosure(table):
    distant_name_text = (
        "Zorvath please write to me or ask the nurse about zq@mail.example"
    )
    cleaned = collect_clean_texts(
        table(
            [
                *[(1, "Zorvath zq@mail.example")] * 4,
                *[(2, distant_name_text)] * 6,
                *FILLER_DOCS,
            ]
        )
    )
    assert cleaned[1] == "[REDACTED] [EMAIL]" and cleaned[2].startswith(
        "[REDACTED] please"
    )


def test_rejected_matches_and_padding_do_not_shrink_context_window(table):
    rows = [
        (1, f"Zorvath number12 or {CARD_NUMBER} number13 Quill"),
        (2, "Vexley - - -       zq@mail.example"),
        *FILLER_DOCS,
    ]
    cleaned = collect_clean_texts(table(rows))
    assert cleaned[1] == "[REDACTED] number12 or [CARD] number13 [REDACTED]"
    assert cleaned[2] == "[REDACTED] - - -       [EMAIL]"


def test_risky_terms_match_brute_force_cooccurrence_counts(table):
    rng = random.Random(0)
    emails = [f"a{i}@x.example" for i in range(60)]
    vocabulary = [*emails, *(f"w{i}" for i in range(700))]
    texts = [rng.choices(vocabulary, k=rng.randint(1, 25)) for _ in range(150)]
    texts += [*texts[:10], *(text[2:] for text in texts[5:40])]
    inverted_index = {
        word: {doc_id for doc_id, text in enumerate(texts) if word in text}
        for word in vocabulary
    }
    nearby_pairs = {
        (word, neighbour)
        for text in texts
        for pos, word in enumerate(text)
        for neighbour in text[max(0, pos - 5) : pos + 6]
    }

    def is_risky(word, email):
        shared_doc_ids = inverted_index[word] & inverted_index[email]
        disclosure = 1 - math.log(
            len(shared_doc_ids) / len(inverted_index[word])
        ) / math.log(len(inverted_index[email]) / len(texts))
        return disclosure >= 0.9 and (
            (email, word) in nearby_pairs
            or len({tuple(texts[doc_id]) for doc_id in shared_doc_ids}) > 1
        )

    def redact_word(word, text):
        if word in emails:
            return "[EMAIL]"
        return (
            "[REDACTED]"
            if any(is_risky(word, other) for other in text if other in emails)
            else word
        )

    expected = {
        doc_id: " ".join(redact_word(word, text) for word in text)
        for doc_id, text in enumerate(texts)
    }
    assert collect_clean_texts(table(list(enumerate(map(" ".join, texts))))) == expected


def test_redacts_all_names_in_long_contact_list(table):
    text = "\n".join(f"name{i} box{i}@mail.example" for i in range(3_000))
    cleaned = collect_clean_texts(
        table([(1, text), (2, f"please {text}"), *FILLER_DOCS])
    )
    assert cleaned[1] == "\n".join(["[REDACTED] [EMAIL]"] * 3_000)


def test_generalises_risky_term_to_first_safe_category(table):
    categories = {"antiviral": ["zolvex"], "drug": ["zolvex", "aspirin"]}
    policy = PrivacyPolicy(
        (*DEFAULT_DETECTORS, make_topic_detector(["green pox"])),
        threshold=0.7,
        categories=categories,
    )
    rows = [
        (1, "ask about Zolvex or Green Pox"),
        (2, "the green pox nurse zolvex"),
        *FILLER_DOCS,
    ]
    assert collect_clean_texts(table(rows), policy)[1] == "ask about drug or [TOPIC]"


def test_generalises_risky_term_to_most_specific_safe_word_shape(table):
    # Names, numbers and codes are common in this corpus, but the only year occurs next to the email address.
    background_rows = [
        (doc_id, f"Room {doc_id} {text}") for doc_id, text in FILLER_DOCS
    ]
    rows = [
        (1, "Žorvath žorvath 1987 zq@mail.example 90417 k9x2"),
        (2, None),
        (3, ""),
        *background_rows,
    ]
    cleaned = collect_clean_texts(table(rows), PrivacyPolicy(shapes=WORD_SHAPES))
    assert cleaned == {
        **dict(rows),
        1: "[NAME] [REDACTED] [NUMBER] [EMAIL] [NUMBER] [CODE]",
    }

    rows_with_years = [*rows, *((doc_id, "in 2001") for doc_id in range(500, 550))]
    cleaned = collect_clean_texts(
        table(rows_with_years),
        PrivacyPolicy(categories={"postcode": ["90417", "2001"]}, shapes=WORD_SHAPES),
    )
    assert cleaned[1] == "[NAME] [REDACTED] [YEAR] [EMAIL] postcode [CODE]"


@pytest.mark.parametrize(
    ("rows", "expected"), [([], {}), ([(1, f"pay {CARD_NUMBER}")], {1: "pay [CARD]"})]
)
def test_empty_and_single_document_corpora_have_no_risky_terms(table, rows, expected):
    assert collect_clean_texts(table(rows)) == expected
