"""Tests for PII detection. All addresses, numbers and account names are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    edge_case_rows,
    random_text,
)
from weirline.llm.personal_data import find_personal_data


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_matches(spark, texts, **options) -> list[list[tuple]]:
    rows = (
        find_personal_data(
            create_documents_df(spark, list(enumerate(texts))), **options
        )
        .select("doc_id", "spans")
        .collect()
    )
    return [
        [(span.kind, texts[index][span.start : span.end]) for span in spans]
        for index, spans in sorted(rows)
    ]


def test_validated_spans_match_reference_regexes(spark):
    fragments = [
        "ann@example.org",
        "a@b.c",
        "_x@y.z",
        "@",
        ".",
        "-",
        " ",
        " ",
        "\n",
        "+",
        "😀",
        "é",
        "word",
        "7",
        "0001",
        "192.0.2.1",
        "256.1.1.1",
        "99999999999.1.1.1",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-0199",
        "+378282246310005",
    ]
    rng = random.Random(1)
    rows = [
        (index, "".join(rng.choices(fragments, k=index % 25))) for index in range(600)
    ] + edge_case_rows()
    rows += [(5, "twice ann@example.org")] * 2 + [(None, "192.0.2.7")]
    result_df = find_personal_data(create_documents_df(spark, rows))
    assert_extra_columns_preserved(result_df, "spans")
    actual = result_df.select("text", "spans").collect()
    assert len(actual) == len(rows)
    for text, spans in actual:
        validated = [span[:3] for span in spans if span.kind != "identifier"]
        assert validated == reference_spans(text or "")
        for span in (span for span in spans if span.kind == "identifier"):
            assert not any(
                start < span.end and span.start < end for _, start, end in validated
            )


def test_long_repetitive_text_does_not_hang_or_overflow_stack(spark):
    texts = [
        "a" * 300_000 + " @",
        "1 " * 100_000,
        "9" * 200_000,
        "me@host" + ".x" * 50_000,
        "192.0.2.1 " * 5_000,
    ]
    assert [len(spans) for spans in collect_pii_matches(spark, texts)] == [
        0,
        0,
        0,
        1,
        5_000,
    ]


def test_trusted_patterns_discover_identifiers_over_multiple_iterations(
    spark, either_route
):
    def make_sentence(context: str, value: str) -> str:
        return f"{random_text(context + value, 4)} {context} {value} {random_text(value + context, 4)}"

    handles = [f"user_{index}" for index in range(9)]
    texts = [
        make_sentence("reach me at", f"person{index}@example.org")
        for index in range(60)
    ]
    texts += [
        make_sentence(context, handle)
        for handle in handles
        for context in ("reach me at", "signed in as")
    ]
    texts += [
        make_sentence("of the", f"person{index}@example.org") for index in range(20)
    ]
    texts += [make_sentence("of the", random_text(index, 1)) for index in range(60)]
    texts += [
        make_sentence("signed in as", "K-90210"),
        "Alone: k-90210.",
        make_sentence("of the", "model-3000"),
        random_text(1, 50),
    ]
    matches = collect_pii_matches(spark, texts)
    assert matches[60:78] == [
        [("identifier", handle)] for handle in handles for _ in range(2)
    ]
    assert matches[-4:] == [
        [("identifier", "K-90210")],
        [("identifier", "k-90210")],
        [],
        [],
    ]


def test_bootstraps_from_user_provided_seeds(spark):
    texts = [
        f"{random_text(index, 3)} patient number PN-100{index}" for index in range(6)
    ]
    matches = collect_pii_matches(
        spark, texts, seeds=[f"PN-100{index}" for index in range(5)]
    )
    assert matches[5] == [("identifier", "PN-1005")]


def test_bootstrap_follows_chained_contexts_until_convergence(spark):
    texts = [
        f"{context} code_{index + offset}"
        for index, context in enumerate("abcdefg")
        for offset in range(2)
    ]
    matches = collect_pii_matches(
        spark, texts, seeds=["code_0"], min_support=1, min_score=1e-6
    )
    assert matches == [[("identifier", text.split()[1])] for text in texts]


def test_trusted_pattern_matches_any_token_across_gaps_without_propagating_common_words(
    spark,
):
    texts = [
        f"{random_text(index, 4)} reach me at person{index}@example.org"
        for index in range(30)
    ]
    texts += [f"the {random_text(index, 20)} and the rest" for index in range(10)]
    cases = {
        "Reach me at annsmith.": ["annsmith"],
        "reach me at bo_1": ["bo_1"],
        f"reach{' ' * 200}me at{' ' * 200}user_77, or reach me at{'!' * 200} Zoë": [
            "user_77",
            "Zoë",
        ],
        "reach me at the office": ["the"],
        "Thanks, AnnSmith and annsmithy!": ["AnnSmith"],
        "So Mr O'Neil met JO, not Joe.": ["Mr O'Neil", "JO"],
    }
    matches = collect_pii_matches(spark, [*texts, *cases], seeds=["jo", "Mr O'Neil"])
    assert matches[30:] == [[]] * 10 + [
        [("identifier", token) for token in tokens] for tokens in cases.values()
    ]


def reference_bootstrap(texts: list[str], seeds: set[str]) -> list[list[tuple]]:
    """Return each text's flagged words and confidence scores by enumerating every word's context patterns."""
    tokens, ngram_counts = [], Counter()
    for doc_id, words in enumerate(tuple(text.split()) for text in texts):
        for pos, word in enumerate(words):
            ngram_counts.update({words[pos : pos + size] for size in (1, 2)})
            neighbors = [("before", words[max(pos - size, 0) : pos]) for size in (1, 2)]
            neighbors += [("after", words[pos + 1 : pos + 1 + size]) for size in (1, 2)]
            tokens.append(
                (doc_id, word, {pattern for pattern in neighbors if pattern[1]})
            )

    def compute_confidence(patterns: set, trusted: dict) -> float:
        return 1 - math.prod(1 - trusted.get(pattern, 0) for pattern in patterns)

    candidates, new_candidates = (
        set(),
        {word for _, word, _ in tokens if "_" in word} | seeds,
    )
    while not new_candidates <= candidates:
        candidates |= new_candidates
        words_by_pattern, contexts, known, prev_known = (
            defaultdict(list),
            defaultdict(set),
            dict.fromkeys(seeds, 1.0),
            {},
        )
        for _, word, patterns in (token for token in tokens if token[1] in candidates):
            contexts[word] |= patterns
            for pattern in patterns:
                words_by_pattern[pattern].append(word)
        while len(known) != len(prev_known):
            prev_known, trusted = known, {}
            for pattern, words in words_by_pattern.items():
                support = [known[word] for word in set(words) if word in known]
                score = (
                    sum(support)
                    / (len(set(words)) + 1)
                    * len(words)
                    / ngram_counts[pattern[1]]
                )
                trusted |= (
                    {pattern: score} if len(support) >= 3 and score >= 0.41 else {}
                )
            known = {
                word: compute_confidence(word_patterns, trusted)
                for word, word_patterns in contexts.items()
                if word_patterns & trusted.keys()
            }
            known |= dict.fromkeys(seeds, 1.0)
        match_counts = Counter(
            word for _, word, patterns in tokens if patterns & trusted.keys()
        )
        new_candidates = {
            word
            for word, count in match_counts.items()
            if count >= ngram_counts[word,] / 4
        }

    matches = [[] for _ in texts]
    for doc_id, word, patterns in tokens:
        if confidence := max(known.get(word, 0), compute_confidence(patterns, trusted)):
            matches[doc_id].append((word, pytest.approx(confidence)))
    return matches


def test_bootstrap_matches_reference(spark):
    rng = random.Random(5)
    names = [f"user_{n}" if n % 3 else f"name{'x' * n}" for n in range(22)]
    contexts = {
        "mail to": names[:12],
        "signed": names[4:16],
        "posted by": [*names[7:19], "the"],
        "near": names[17:],
    }
    texts = [
        f"{random_text(rng.random(), 2, 30)} {prefix} {name} the end"
        for prefix, values in contexts.items()
        for name in values
    ]
    texts += [f"{random_text(index, 9, 30)} the end" for index in range(90)]
    seeds = set(names[:8])
    result_df = find_personal_data(
        create_documents_df(spark, list(enumerate(texts))), seeds, min_score=0.41
    ).orderBy("doc_id")
    matches = [
        [(row.text[span.start : span.end], span.confidence) for span in row.spans]
        for row in result_df.collect()
    ]
    assert matches == reference_bootstrap(texts, seeds)
    assert set(names[:16]) <= {
        word for spans in matches for word, _ in spans
    } and not any(matches[-90:])


def test_empty_input_returns_no_spans(spark):
    assert collect_pii_matches(spark, []) == []
