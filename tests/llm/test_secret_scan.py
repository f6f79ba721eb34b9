"""Test secret scanning against a brute-force scan of every text with every rule. All credentials are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from foldsmith.llm.secret_scan import RULES, SecretRule, find_secrets
from foldsmith.llm.trigrams import ANY_TEXT, TrigramIndex, build_trigram_query
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows
from tests.support import get_physical_plan

FRAGMENTS = [
    *[
        "password",
        "PassWd",
        "secret",
        "TOKEN",
        "api_key",
        "apiKey",
        "toKen",
        "=",
        " : ",
        '": "',
        "'",
    ],
    *[
        "AKIA",
        "EXAMPLE0",
        "0123456789abcdef",
        "short",
        " ",
        "\n",
        "😀é",
        "ghp_" + "X" * 36,
        "xoxb-0000000000",
    ],
]


def make_secret_rows():
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=25)) for _ in range(300)]
    texts += [
        "token=secret:abcdefghij",
        "-----BEGIN RSA PRIVATE KEY-----",
        "é token=made-up-0 " * 5000,
    ]
    return [
        *enumerate(texts),
        *[(None, "secret=" + "ab" * 16)] * 2,
        *make_edge_case_rows(),
    ]


def find_expected_secrets(rows, rules):
    for doc_id, text in set(rows):
        for rule in rules:
            spans = (
                match.span(rule.group)
                for match in re.finditer(rule.pattern, text or "", re.ASCII)
            )
            yield from (
                (doc_id, rule.kind, start, end)
                for start, end in spans
                if end - start >= rule.min_length
            )


def test_indexed_scan_matches_brute_force(spark, any_limits):
    secrets_df = find_secrets(documents(spark, make_secret_rows()))
    assert to_multiset(secrets_df.drop("document")) == to_multiset(
        find_expected_secrets(make_secret_rows(), RULES)
    )
    assert not re.search("Python|Arrow", get_physical_plan(secrets_df))


def test_full_index_supports_new_rules_and_prunes_candidates(spark):
    docs_df = documents(spark, make_secret_rows())
    index = TrigramIndex.of(docs_df)
    rules = [SecretRule("header", "BEGIN (RSA|DSA)"), SecretRule("digits", "[0-9]{10}")]
    assert index.search({"header": build_trigram_query(rules[0].pattern)}).count() == 1
    assert to_multiset(
        find_secrets(docs_df, rules, index).drop("document")
    ) == to_multiset(find_expected_secrets(make_secret_rows(), rules))
    assert to_multiset(
        find_secrets(docs_df, rules[1:]).drop("document")
    ) == to_multiset(find_expected_secrets(make_secret_rows(), rules[1:]))


def test_whole_match_includes_key_but_min_length_applies_to_value(spark):
    docs_df = documents(spark, [(1, "password = short é api_key: 'made-up-0'")])
    assert to_multiset(
        find_secrets(docs_df, whole_matches=True).drop("document")
    ) == to_multiset([(1, "assign", 19, 38)])


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("pattern", "clauses"),
    [
        ("AKIA[A-Z]+", ["aki kia"]),
        ("ab[cd]e", ["abc bce", "abd bde"]),
        ("(abc|xyz).*end", ["abc end", "xyz end"]),
    ],
)
def test_extracts_required_trigrams(pattern, clauses):
    assert build_trigram_query(pattern) == {
        frozenset(clause.split()) for clause in clauses
    }


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{32,}", "abc|d", "(abc)*", "a[^b]c", r"\p{L}abc", "[a[b]]cde", "äöü"],
)
def test_unindexable_patterns_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == ANY_TEXT


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "[ab]", "[a-c]", "[^a]", "."]),
    lambda parts: st.one_of(
        st.lists(parts, min_size=2, max_size=4).map("".join),
        st.builds("({}|{})".format, parts, parts),
        st.builds(
            "({}){}".format,
            parts,
            st.sampled_from(["?", "{0,2}", "{1,3}", "{2}", "{4,5}"]),
        ),
    ),
    max_leaves=8,
)


@settings(deadline=None, max_examples=300)
@given(st.data(), PATTERNS)
def test_every_regex_match_satisfies_its_trigram_query(data, pattern):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcBx")).lower()
    assert any(
        all(trigram in text for trigram in clause)
        for clause in build_trigram_query(pattern)
    )
