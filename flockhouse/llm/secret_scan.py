"""Scan documents for credentials, using a trigram index to prefilter the candidates for each rule.

Uses only built-in Spark functions.
"""

import operator
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    get,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from flockhouse.llm.tables import broadcast_if_small, stored, unnest_row, sanitized_text
from flockhouse.llm.trigrams import (
    MATCH_ALL,
    required_trigrams,
    row_key,
    build_trigram_index,
)


class SecretRule(NamedTuple):
    """A detection rule. A match of the Java regex `pattern` counts if its `group` has at least `min_chars` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Extend the base rules with credentials that have a documented prefix or format.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]{1,31}-----)?",
    ),
    SecretRule("github", r"(?<!\w)gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"(?<!\w)[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"(?<!\w)AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]{1,64}:[^\s/:@]{3,128}@"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a `secrets` array with the `kind`, `start` and `end` of each match, sorted by start and then by rule.

    Offsets are in code points and `end` is exclusive. Each rule's matches are leftmost and non-overlapping, but matches
    from different rules may overlap. Null and empty texts get an empty array. Patterns must not match the empty string.

    Args:
        index: Materialized `build_trigram_index` output for `docs`. If omitted, only the required postings are built.
    """
    candidates = broadcast_if_small(stored(find_candidate_rows(docs, rules, index)))
    joined = docs.select(struct("*").alias("row"), row_key()).join(
        candidates, "row_key", "left"
    )
    joined = joined.withColumn("text", col("row.text")).withColumn(
        "text", sanitized_text()
    )

    def apply_rule(rule_idx: int, rule: SecretRule) -> Column:
        is_candidate = lit(
            required_trigrams(rule.pattern) == MATCH_ALL
        ) | array_contains("rules", rule_idx)
        return when(
            coalesce(is_candidate, lit(False)) & col("text").rlike(rule.pattern),
            _match_spans(rule_idx, rule),
        )

    matches = sort_array(
        flatten(
            array_compact(
                array(*(apply_rule(*indexed_rule) for indexed_rule in enumerate(rules)))
            )
        )
    )
    fields = ("kind", "start", "end")
    return unnest_row(
        joined,
        secrets=transform(
            matches, lambda span: struct(*(span[f].alias(f) for f in fields))
        ),
    )


def find_candidate_rows(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None = None
) -> DataFrame:
    """Return each `row_key` that satisfies a rule's trigram query, with the matching rule indices in `rules`.

    Rules with no required trigrams are omitted because they must run on every document. Posting lists are intersected
    by grouping on the document, so very common trigrams do not become hot keys.
    """
    queries = {
        i: query
        for i, rule in enumerate(rules)
        if (query := required_trigrams(rule.pattern)) != MATCH_ALL
    }
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    postings = (
        build_trigram_index(docs, query_trigrams)
        if index is None
        else index.filter(col("trigram").isin(query_trigrams))
    )
    doc_trigrams = postings.groupBy("row_key").agg(
        collect_set("trigram").alias("present")
    )
    matching_rules = array(
        *(when(query.holds_for(col("present")), i) for i, query in queries.items())
    )
    candidates = doc_trigrams.select(
        "row_key", array_compact(matching_rules.cast("array<int>")).alias("rules")
    )
    return candidates.filter(F.size("rules") > 0)


def _match_spans(rule_idx: int, rule: SecretRule) -> Column:
    """Compute match spans from cumulative match and gap lengths, since Spark does not return match offsets."""

    def match_lengths(group: int) -> Column:
        return transform(regexp_extract_all("text", lit(rule.pattern), group), F.length)

    def build_span(end: Column, length: Column) -> Column:
        start = end - length
        order = lit(rule_idx)
        kind = lit(rule.kind)
        return struct(
            start.alias("start"),
            order.alias("order"),
            end.alias("end"),
            kind.alias("kind"),
        )

    gap_lengths = transform(split("text", rule.pattern), F.length)
    spans = zip_with(
        _prefix_sums(zip_with(gap_lengths, match_lengths(0), operator.add)),
        match_lengths(0),
        build_span,
    )
    return array_compact(
        zip_with(
            spans,
            match_lengths(rule.group),
            lambda s, size: when(size >= rule.min_chars, s),
        )
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by stride doubling. Appending to an array would be quadratic in the number of matches."""

    def add_shifted(totals: Column, stride: Column) -> Column:
        updated = transform(
            totals, lambda total, i: total + coalesce(get(totals, i - stride), lit(0))
        )
        return when(stride < F.size(totals), updated).otherwise(totals)

    return aggregate(
        expr("transform(sequence(0, 30), bit -> shiftleft(1, bit))"),
        values,
        add_shifted,
    )
