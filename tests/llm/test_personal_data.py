"""Tests for personal data (PII) detection. All names, numbers and addresses are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from punctuality.llm.label_model import fit_label_model
from punctuality.llm.personal_data import find_personal_data, fit_personal_data_model
from punctuality.llm.queries import personal_data_findings
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    random_text,
    write_corpus,
)
from tests.support.results import collect_sorted_rows


def is_luhn_valid(digits: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, doubled + digits[::-2])) % 10 == 0


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19
        and is_luhn_valid(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def test_rule_based_spans_match_reference_patterns(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"a.@_+- \n𝄞é(",
        "x@y.z",
        "1.2.3.4",
        "0000255.0.0.256",
        "4111 1111 1111 1111",
        "+1 (202) 555-0143",
        "12",
    ]
    texts = [
        "a@b.c_d@e.f",
        None,
        *("".join(rng.choices(fragments, k=12)) for _ in range(400)),
    ]
    expected, reference_spans = [], []
    for doc_id, text in enumerate(texts):
        spans_by_kind = {
            kind: [
                match.span()
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        }
        reference_spans.append(
            [
                f"{kind}:{start}:{end}"
                for kind, spans in spans_by_kind.items()
                for start, end in spans
            ]
        )
        expected.append(
            (
                doc_id,
                *map(len, spans_by_kind.values()),
                hashlib.sha256(",".join(reference_spans[-1]).encode()).hexdigest(),
            )
        )
    result = collect_sorted_rows(
        personal_data_findings(spark, write_corpus(tmp_path, texts))
    )
    assert [row[:6] for row in result] == expected
    assert all(
        set(spans) <= set(row[6].split(","))
        for spans, row in zip(reference_spans, result)
    )


@pytest.mark.parametrize("learns_from", ["the_same_texts", "nothing"])
def test_classifier_redacts_additional_pii_types_without_false_positives(
    spark, learns_from
):
    redactions = {
        "Dear Maria Quillfeather, hello": "Dear [NAME], hello",
        "call (202) 555-0143 or +1 (202) 555-0144": "call [PHONE] or [PHONE]",
        "ssn 123-45-6789": "ssn [SSN]",
        "account GB82 WEST 1234 5698 7654 32.": "account [IBAN].",
        "lives at 12 Invented Road now": "lives at [ADDRESS] now",
        "write to jo.doe [at] example [dot] org": "write to [EMAIL]",
    }
    non_pii = [
        "order 000-12-3456",
        "serial 202 555 0143",
        "General Public License",
        "Was Was",
        "4111111111111112",
    ]
    documents = make_documents_df(spark, [*redactions, *non_pii] * 20)
    model = fit_personal_data_model(
        documents if learns_from == "the_same_texts" else documents.limit(0)
    )
    assert (
        collect_by_doc_id(find_personal_data(documents, model), "redacted_text")
        == [*redactions.values(), *non_pii] * 20
    )


def test_classifier_learns_context_not_covered_by_labeling_functions(spark):
    rng = random.Random(2)

    def random_phone_number() -> str:
        return f"202 555 {rng.randrange(10_000):04d}"

    train_texts = [
        f"{random_text(rng, 5)} {template.format(random_phone_number())}"
        for template in ["call {} evenings", "order {} pallets"] * 80
    ]
    model = fit_personal_data_model(make_documents_df(spark, train_texts))
    test_df = make_documents_df(
        spark, [f"{random_phone_number()} evenings", f"{random_phone_number()} pallets"]
    )
    assert list(
        map(len, collect_by_doc_id(find_personal_data(test_df, model), "personal_data"))
    ) == [1, 0]


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(3)
    accuracies = np.array([0.95, 0.8, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(
        rng.random((50_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 4)) < 0.8)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        np.zeros(len(patterns), int), patterns, counts, group_count=1
    )
    assert model.accuracies[0] == pytest.approx(accuracies, abs=0.02)
