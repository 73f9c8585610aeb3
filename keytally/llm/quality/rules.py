"""Scores document quality by combining heuristic rule votes into a probability with a label model.

No Python runs on executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.llm.quality.label_model import ABSTAIN, BAD, GOOD, LabelModel
from keytally.llm.quality.signals import text_signals
from keytally.llm.support.rows import pack_row, unpack_row
from keytally.scratch import materialize

# Fitting collects one row per vote pattern, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12
# Hard filter: texts this short or repetitive are rejected regardless of the votes.
_BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class Rule:
    """A labelling function that votes GOOD if ``measure <= good_up_to`` and BAD if ``measure >= bad_from``.

    ``measure`` is a SQL expression over the ``text_signals`` fields. The rule abstains if the value is null
    or between the thresholds.
    """

    name: str
    measure: str
    good_up_to: float
    bad_from: float

    def vote(self) -> Column:
        measure = F.expr(self.measure)
        return (
            F.when(measure <= self.good_up_to, GOOD)
            .when(measure >= self.bad_from, BAD)
            .otherwise(ABSTAIN)
        )


# Some rules abstain on short texts, where a single phone number or heading could flip the vote.
RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.02, 0.15),
    Rule(
        "non_letters", "if(n_words >= 40, n_non_letters / word_chars, NULL)", 0.1, 0.25
    ),
    Rule(
        "letterless_words",
        "if(n_words >= 40, n_letterless_words / n_words, NULL)",
        0.05,
        0.2,
    ),
    Rule("shouting", "try_divide(n_capitals, word_chars)", 0.1, 0.4),
    Rule("word_length", "abs(try_divide(word_chars, n_words) - 6.5)", 2.5, 3.5),
    Rule("duplicate_lines", "if(n_lines >= 3, n_dup_lines / n_lines, NULL)", 0.1, 0.4),
    Rule("repeated_passages", "try_divide(n_repeat_words, n_words)", 0.05, 0.3),
    Rule("echoes", "try_divide(n_echo_words, n_words)", 0.1, 0.3),
    Rule(
        "poor_vocabulary",
        "1 - try_divide(ln(n_distinct_words), ln(n_words))",
        0.15,
        0.24,
    ),
    Rule(
        "unfinished_lines",
        "if(n_lines >= 3, 1 - n_stopped_lines / n_lines, NULL)",
        0.3,
        0.9,
    ),
)


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    keep: Sequence[str] | None = None,
) -> tuple[DataFrame, LabelModel]:
    """Return each row's ``keep`` columns (default: all) with its quality score, and the model fitted on all rows.

    Adds the ``text_signals`` fields, ``votes`` (in the order of ``rules``), the posterior
    ``quality_probability``, ``base_failed`` (under 10 words, or over 20% of words in repeated n-grams)
    and ``kept`` (probability of at least ``min_probability`` and not ``base_failed``). Texts are read once.

    Null and empty texts have no words, so they fail the base filter; long texts are not truncated. Every
    row, including duplicates, is scored and counted separately, using only ``text``. Output columns
    overwrite input columns of the same name. Empty input produces an empty result and the prior model.
    """
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"expected 1 to {MAX_RULES} rules")
    with_signals = materialize(
        docs.select(pack_row(docs, keep), text_signals(F.col("text")).alias("signals"))
    )
    with_votes = with_signals.select("row", "signals.*").withColumn(
        "votes", F.array(*[rule.vote() for rule in rules])
    )
    pattern_counts = sorted(with_votes.groupBy("votes").count().collect())
    model = LabelModel.fit(
        {tuple(votes): count for votes, count in pattern_counts}, len(rules)
    )

    probability = model.probability_column(F.col("votes"))
    base_failed = F.expr(_BASE_FAILED)
    scored = unpack_row(
        with_votes,
        **{name: F.col(name) for name in with_votes.columns[1:]},
        quality_probability=probability,
        base_failed=base_failed,
        kept=~base_failed & (probability >= min_probability),
    )
    return scored, model
