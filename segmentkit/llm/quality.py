"""Document quality rules: metrics are computed once, and policies are applied as bitmasks over the result.

The metrics table holds each document's metrics and one failure bit per rule. Changing a policy or running
a rule ablation reads only this table, never the text. Building it requires no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.llm.abusive_stems import count_stem_words
from segmentkit.llm.arrays import POSITION_MASK, bind, index_range
from segmentkit.llm.rows import unique_column_name, with_columns_evaluated_once
from segmentkit.llm.text import (
    WORD_PATTERN,
    count_characters,
    count_matches,
    document_text,
    matches,
)

PHRASE_WORDS = 3

# Common English insults.
INSULTS = (
    "asshole bastard bitch clown cretin dimwit disgusting dumbass idiot imbecile jackass jerk loser "
    "lowlife moron pathetic scum scumbag slut stupid trash whore worthless"
).split()

# SQL failure condition for each rule. A rule's position determines its bit, so append new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "n_dup_lines > 1 AND 100 * n_dup_lines > 30 * n_lines",
    "symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 40 * n_letters",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "teasers": "n_ellipsis_lines > 1 AND 100 * n_ellipsis_lines > 30 * n_lines",
    "broken_encoding": "100 * n_broken_chars > word_chars",
    "abusive": "n_insults > 1 AND 1000 * n_insults > n_words",
    "abusive_stems": "n_stem_words > 2 AND 100 * n_stem_words > n_words",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules used to reject documents. Published versions must not change."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def violations(self) -> Column:
        """Return `failure_bits` masked to this policy's rules."""
        return F.col("failure_bits").bitwiseAND(self.mask)


BASE_POLICY = Policy(1, ("too_short", "repeated_phrases"))
FORM_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "repeated_lines",
        "symbols",
        "odd_word_length",
        "few_letters",
        "shouting",
        "bullet_list",
        "teasers",
        "broken_encoding",
    ),
)
INSULT_POLICY = Policy(3, (*FORM_POLICY.rules, "abusive"))
CURRENT_POLICY = Policy(4, (*INSULT_POLICY.rules, "abusive_stems"))
POLICIES = (BASE_POLICY, FORM_POLICY, INSULT_POLICY, CURRENT_POLICY)


def _filter_duplicate_items(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the array items whose key occurs more than once. Items must sort by that key first."""

    def filter_sorted(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key_fn(item).isin(
                key_fn(F.get(sorted_items, i - 1)), key_fn(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return bind(F.sort_array(items), filter_sorted)


def _repeated_word_count(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then compared exactly."""

    def ngram_at(pos: Column) -> list[Column]:
        return [F.get(words, pos + offset) for offset in range(PHRASE_WORDS)]

    starts = index_range(F.size(words) - (PHRASE_WORDS - 1))
    hashed = F.transform(
        starts,
        lambda pos: F.xxhash64(*ngram_at(pos))
        .bitwiseAND(~POSITION_MASK)
        .bitwiseOR(pos),
    )
    candidates = _filter_duplicate_items(
        hashed, lambda packed: packed.bitwiseAND(~POSITION_MASK)
    )
    candidate_ngrams = F.transform(
        F.transform(
            candidates, lambda packed: packed.bitwiseAND(POSITION_MASK).cast("int")
        ),
        lambda pos: F.struct(
            F.concat_ws(" ", *ngram_at(pos)).alias("phrase"), pos.alias("at")
        ),
    )
    repeated = _filter_duplicate_items(candidate_ngrams, lambda ngram: ngram["phrase"])
    covered_positions = F.transform(
        repeated,
        lambda ngram: F.sequence(ngram["at"], ngram["at"] + (PHRASE_WORDS - 1)),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _build_quality_metrics(
    tokenized: Column, abusive_stems: Sequence[str]
) -> dict[str, Column]:
    text = tokenized["text"]
    words = tokenized["words"]
    lines = tokenized["lines"]

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    normalized_words = F.split(F.lower(text), r"\P{L}+")
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_matches(text, "[#*$%&|<>]"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_word_count(words),
        "n_letters": count_characters(text, r"[\p{L}\p{M}]"),
        "n_capitals": count_matches(text, r"\p{Lu}"),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: F.right(line, F.lit(4)).rlike(r"\.\.\.|…"))
        ),
        "n_broken_chars": count_matches(text, r"[\x00-\x08\uFFFD]"),
        "n_insults": F.size(
            F.filter(normalized_words, lambda word: word.isin(INSULTS))
        ),
        "n_stem_words": count_stem_words(text, abusive_stems),
    }


def compute_quality_metrics(
    docs: DataFrame, abusive_stems: Sequence[str] = ()
) -> DataFrame:
    """Add the metric columns referenced by `RULES`, plus `failure_bits`, a bitmask of the failed rules.

    `abusive_stems` lists the word prefixes counted by the rule of that name; if empty, the rule always passes.

    Rows are evaluated independently, so IDs are ignored and duplicate rows get identical results. Null or
    empty text scores 0 on every metric and fails only `too_short`. There is no text length limit. Other
    columns pass through unless an output column has the same name; drop `text` to store the metrics table.
    Empty input returns an empty DataFrame.
    """
    text = document_text()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = F.struct(
        text.alias("text"),
        matches(text, WORD_PATTERN).alias("words"),
        lines.alias("lines"),
    )

    def build_metrics_struct(tokenized_doc: Column) -> Column:
        metrics = _build_quality_metrics(tokenized_doc, abusive_stems)
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    temp_col = unique_column_name(docs, "measured")
    metrics_df = with_columns_evaluated_once(
        docs, {temp_col: bind(tokenized, build_metrics_struct)}
    )
    metric_cols = {
        name: F.col(temp_col)[name]
        for name in metrics_df.schema[temp_col].dataType.names
    }
    failure_bits = sum(
        F.when(F.expr(RULES[name]), bit).otherwise(0) for name, bit in RULE_BITS.items()
    )
    return (
        metrics_df.withColumns(metric_cols)
        .drop(temp_col)
        .withColumn("failure_bits", failure_bits.cast("long"))
    )


def _decode_rule_names(bitmask: Column) -> Column:
    rule_names = [
        F.when(bitmask.bitwiseAND(bit) != 0, name) for name, bit in RULE_BITS.items()
    ]
    return F.array_compact(F.array(*rule_names))


def apply_policy(metrics_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add `policy_version`, `failed_rules` and `kept`, which is true if all of the policy's rules pass."""
    return metrics_df.withColumns(
        {
            "policy_version": F.lit(policy.version),
            "failed_rules": _decode_rule_names(policy.violations()),
            "kept": policy.violations() == 0,
        }
    )


def filter_by_quality(
    docs: DataFrame, policy: Policy = CURRENT_POLICY, abusive_stems: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that pass `policy`, preserving all input columns even if their names clash with metrics."""
    metrics_df = compute_quality_metrics(
        docs.select(F.struct("*").alias("document"), "text"), abusive_stems
    )
    return apply_policy(metrics_df, policy).filter("kept").select("document.*")


def compute_rule_ablations(
    metrics_df: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the impact of each rule in each policy from a single aggregation by `failure_bits`.

    `n_failing` counts the documents that fail the rule, and `n_kept` those that pass the policy. Removing
    the rule would recover `n_regained` documents and `words_regained` words. `implied_rules` lists the
    policy's other rules that every failing document also fails; any of them makes this rule redundant.
    Empty input returns an empty DataFrame.
    """
    ablation_cases = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(name).alias("rule"),
            F.lit(RULE_BITS[name]).cast("long").alias("bit"),
            policy.violations().alias("violations"),
        )
        for policy in policies
        for name in policy.rules
    ]
    bitmask_counts = metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    violations = F.col("violations")
    bit = F.col("bit")
    fails_rule = violations.bitwiseAND(bit) != 0

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        bitmask_counts.select("docs", "words", F.inline(F.array(*ablation_cases)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("docs", violations == 0).alias("n_kept"),
            sum_if("docs", fails_rule).alias("n_failing"),
            sum_if("docs", violations == bit).alias("n_regained"),
            sum_if("words", violations == bit).alias("words_regained"),
            _decode_rule_names(
                F.bit_and(F.when(fails_rule, violations.bitwiseXOR(bit)))
            ).alias("implied_rules"),
        )
    )
