"""Scan documents for credentials, using a trigram index to prefilter the candidates for each rule.

Documents are processed entirely with built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldsmith.llm.documents import DOC_KEY, document_key
from foldsmith.llm.trigrams import (
    ANY_TEXT,
    TrigramIndex,
    build_trigram_query,
    collect_query_trigrams,
)
from foldsmith.workspace import broadcast_if_small


@dataclass(frozen=True)
class SecretRule:
    """A Java regular expression whose leftmost, non-overlapping and non-empty matches contain secrets.

    The secret is capture group `group`, which must end where the match ends. A match with a secret shorter
    than `min_length` is dropped, but still consumes its text.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Published formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]{2,9} )?PRIVATE KEY-----"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: TrigramIndex | None = None,
    whole_matches: bool = False,
) -> DataFrame:
    """Return one row per secret: `DOC_KEY`, `doc_id`, `kind`, `start` and `end` (0-based characters, end exclusive).

    Each rule runs on the documents that satisfy its trigram query, or on all of them if it has no required
    trigram. Pass a stored `index` of the same documents to try new rules without reindexing. A null text
    has no secrets, rows with the same ID and text are reported once, and other columns are ignored.
    With `whole_matches`, a span covers the full match, including for example the name a secret is assigned to.
    """
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    if not 0 < len(queries) == len(rules):
        raise ValueError("There must be rules, and each needs a kind of its own")
    index_queries = {
        kind: query for kind, query in queries.items() if query != ANY_TEXT
    }
    candidates = (
        index or TrigramIndex.of(docs, collect_query_trigrams(index_queries.values()))
    ).search(index_queries)
    joined = docs.select(document_key(), "text").join(
        broadcast_if_small(candidates), DOC_KEY, "left"
    )

    def apply_rule(rule: SecretRule) -> Column:
        is_candidate = (
            F.array_contains("satisfied", rule.kind)
            if rule.kind in index_queries
            else F.lit(True)
        )
        return F.when(
            is_candidate,
            F.when(
                F.col("text").rlike(rule.pattern), _extract_matches(rule, whole_matches)
            ),
        )

    matches = joined.select(
        DOC_KEY, F.inline(F.flatten(F.array_compact(F.array(*map(apply_rule, rules)))))
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy(DOC_KEY, "kind").orderBy("ordinal")
    )
    secrets = matches.distinct().withColumn("end", end_offset).filter("is_secret")
    return secrets.select(
        DOC_KEY,
        f"{DOC_KEY}.doc_id",
        "kind",
        (F.col("end") - F.col("length")).alias("start"),
        "end",
    )


def _extract_matches(rule: SecretRule, whole_matches: bool) -> Column:
    """Extract a rule's matches from `text`. `advance` is each match's end offset relative to the previous one's."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", rule.pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def build_match_struct(part: Column, ordinal: Column) -> Column:
        return F.struct(
            F.lit(rule.kind).alias("kind"),
            ordinal.alias("ordinal"),
            (F.length(part["gap"]) + F.length(part["whole"])).alias("advance"),
            F.length(part["whole" if whole_matches else "secret"]).alias("length"),
            (F.length(part["secret"]) >= rule.min_length).alias("is_secret"),
        )

    return F.transform(parts, build_match_struct)
