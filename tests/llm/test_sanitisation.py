"""All names, addresses and numbers in this file are synthetic test data."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

import pytest

from footfall.llm import queries, sanitisation
from footfall.llm.sanitisation import SanitisationPolicy, sanitise
from tests.llm import corpus


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


IDENTIFIER_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_identifiers(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in IDENTIFIER_RULES.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def letters():
    """Return texts where three words occur only with one email; one word has a common prefix."""
    common = [f"the harbour office writes note {i}" for i in range(60)]
    filler = " ".join(corpus.prose(1, 60))
    return [
        f"Zyxelton harpsichordist office ann@example.org one {filler} ZYXELTON distant",
        f"😀 the harpsichordist of Zyxelton, ANN@example.org, office {' ' * 200} distant",
        *["copied bob@example.org singular"] * 3,
        *common,
    ]


def reference_disclosure_scores(texts, smoothing):
    def extract_terms(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {*words, *(f"{word[:3]}*" for word in words if len(word) > 4)}

    doc_features = [
        (
            {
                f"email:{m[0].lower()}"
                for m in re.finditer(IDENTIFIER_RULES["email"][0], t)
            },
            extract_terms(t),
        )
        for t in texts
    ]
    entity_counts, term_counts = (
        Counter(x for features in doc_features for x in features[i]) for i in (0, 1)
    )
    cooccurrences = Counter(
        pair for features in doc_features for pair in product(*features)
    )
    return {
        (entity, term): 1
        + math.log(n / (term_counts[term] + smoothing))
        / math.log(len(texts) / entity_counts[entity])
        for (entity, term), n in cooccurrences.items()
    }


def test_disclosure_equals_smoothed_pmi_over_information_content(spark, letters):
    estimates = sanitisation.term_disclosures(
        corpus.documents(spark, enumerate(letters))
    ).collect()
    assert {row[:2]: row.disclosure for row in estimates} == pytest.approx(
        reference_disclosure_scores(letters, SanitisationPolicy().smoothing)
    )


def test_protects_single_document_entity_and_preserves_common_words(spark):
    rng = random.Random(0)
    vocabulary = corpus.prose(3, 1_500)
    texts = [
        f"write to the office {' '.join(rng.choices(vocabulary, k=6))}"
        for _ in range(600)
    ]
    texts[:40] = [f"{text} u{i % 30}@example.org" for i, text in enumerate(texts[:40])]
    texts.append("write to the Zyxelton office ann@example.org")
    result = (
        sanitise(corpus.documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert result[-1].sanitised_text == "write to the [REDACTED] office [EMAIL]"

    scores = reference_disclosure_scores(texts, SanitisationPolicy().smoothing)
    for text, row in zip(texts, result, strict=True):
        *words, last_word = text.split()
        sensitive_terms = [
            word
            for word in words
            if scores.get((f"email:{last_word}", word.lower()), 0) > 0.9
        ]
        assert [
            text[s.start : s.end] for s in row.personal if s.kind == "term"
        ] == sensitive_terms
    assert sum(len(row.personal) for row in result) > 41 + 5


def test_redacts_all_sensitive_terms_in_long_texts(spark):
    rare_terms = " ".join(f"w{i}x" for i in range(40_000))
    texts = [
        f"ann@example.org {rare_terms}",
        f"{rare_terms} ann@example.org",
        *["other"] * 200,
    ]
    result = sanitise(corpus.documents(spark, enumerate(texts))).selectExpr(
        "sum(size(personal))"
    )
    assert result.first()[0] == 2 * 40_001


def test_sensitive_terms_are_generalised_or_redacted(spark, letters, tiny_broadcasts):
    docs = corpus.add_conflicting_columns(
        corpus.documents(spark, [*enumerate(letters), *corpus.make_edge_case_rows()])
    )
    result = sanitise(docs)
    rows = corpus.collect_dicts(result)
    changed = {
        r["doc_id"]: r["sanitised_text"]
        for r in rows
        if r["sanitised_text"] != r["text"]
    }
    assert len(rows) == docs.count() and sorted(changed) == [0, 1, 2, 3, 4]
    assert changed[0].startswith("[REDACTED] har* office [EMAIL] one ")
    assert changed[0].endswith(" [REDACTED] [REDACTED]")
    assert changed[1].startswith("😀 the har* of [REDACTED], [EMAIL], office")
    # "singular" is generalised because a word in the long edge-case text shares its prefix.
    assert changed[2] == "[REDACTED] [EMAIL] sin*"
    assert all(row["personal"] == [] for row in rows if row["doc_id"] not in changed)
    corpus.assert_columns_preserved(rows, ["personal"])
    assert not corpus.uses_python_workers(result)


def test_redacts_terms_above_disclosure_threshold_at_any_distance(spark):
    """A term in four of 100 documents has a disclosure score of 0.92; one in five scores 0.85."""
    gap = " " * 5_000
    texts = [f"ann@example.org{separator}four five" for separator in (" ", ", ")]
    texts += [
        f"ann@example.org{gap}four five Ann",
        "four five",
        "five",
        *["other"] * 95,
    ]
    docs = corpus.documents(spark, enumerate(texts))
    result = sanitise(docs, SanitisationPolicy(smoothing=0)).orderBy("doc_id").collect()
    assert [row.sanitised_text for row in result] == [
        "[EMAIL] [REDACTED] five",
        "[EMAIL], [REDACTED] five",
        f"[EMAIL]{gap}[REDACTED] five [REDACTED]",
        *texts[3:],
    ]


def test_redacts_configured_named_entities(spark):
    texts = [
        "Mira Voss takes quillorin",
        "quillorin for MIRA VOSS",
        "Mira Vossen takes tea",
        "for",
    ]
    policy = SanitisationPolicy(
        [sanitisation.named_entities("name", ["Mira Voss"])], smoothing=0
    )
    result = (
        sanitise(corpus.documents(spark, enumerate(texts)), policy)
        .orderBy("doc_id")
        .collect()
    )
    expected = ["[NAME] takes [REDACTED]", "[REDACTED] for [NAME]", *texts[2:]]
    assert [row.sanitised_text for row in result] == expected


def test_empty_input_returns_no_rows(spark):
    assert sanitise(corpus.documents(spark, [])).collect() == []


def test_query_matches_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"@.. -+(_😀a1",
        "255",
        "256.",
        "0010.",
        "1.2.",
        "b@c.d",
        "4111 1111 1111 1111",
        "+49 5550100",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(600)]
    texts += ["1 " * 20_000, "x@y" + ".z" * 20_000, "10.0.0.1, " * 2_000]
    rows = [*enumerate(texts), *corpus.make_edge_case_rows()]
    data_dir = corpus.write_tables(tmp_path, documents=corpus.documents(spark, rows))
    result = queries.personal_data_findings(spark, data_dir).collect()
    text_by_id = {row[0]: row[1] for row in rows}
    assert len(result) == len(rows)
    for row in result:
        expected = ",".join(find_identifiers(text_by_id[row.doc_id] or ""))
        assert row.spans.partition(",term")[0] == expected
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert row[1:5] == tuple(map(expected.count, IDENTIFIER_RULES))
    assert all(sum(row[i] > 0 for row in result) > 5 for i in (1, 2, 3, 4))
