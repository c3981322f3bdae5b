"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions.

The signals follow Rae et al., "Scaling Language Models" (2021), appendix A. Each row is judged on its own whole
text, so nothing is shuffled and ids play no part: repeated rows and rows without an id get their verdict like any
other. A null text has no words and fails. A ratio over no words or no lines is zero.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from postsieve.functions.sql import EMPTY_STRING_ARRAY, let, literal, is_in
from postsieve.llm.corpus import WHITE_SPACE, words

# Frequent function words of English, German, French and Spanish. Other languages need their own.
STOP_WORDS = (
    "the of and to a in is that it for on was with as be by this at are from have not "
    "der die und den von zu das mit für sich des ist auf im nicht dem ein eine als auch "
    "de la le et les en un du que une est pour qui dans au sur par pas avec ne "
    "el y los se del las por una con no para su es al lo"
).split()
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "doubled_word_ratio": ("n_doubled_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """The inclusive bounds of one of the ``COUNTS`` or ``RATIOS``. They hold for texts of every length."""

    signal: str
    at_least: float | None = None
    at_most: float | None = None

    def __post_init__(self):
        if self.signal not in (*COUNTS, *RATIOS):
            raise ValueError(f"Unknown quality signal: {self.signal}")

    def broken(self, counts: str) -> str:
        """SQL for whether a text with this struct of counts breaks the rule."""
        if self.signal in RATIOS:
            part, whole = RATIOS[self.signal]
            value = f"{counts}.{part} / greatest({counts}.{whole}, 1)"
        else:
            value = f"{counts}.{self.signal}"
        bounds = (("<", self.at_least), (">", self.at_most))
        outside = [
            f"{value} {sign} double({bound!r})"
            for sign, bound in bounds
            if bound is not None
        ]
        return f"({' OR '.join(outside) or 'false'})"


BASE_RULES = (
    QualityRule("n_words", at_least=20),
    QualityRule("repeat_word_ratio", at_most=0.3),
)
RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", at_least=3, at_most=10),
    QualityRule("symbol_ratio", at_most=0.1),
    QualityRule("stop_word_ratio", at_least=0.04),
    QualityRule("doubled_word_ratio", at_most=0.3),
    QualityRule("dup_line_ratio", at_most=0.5),
    QualityRule("bullet_line_ratio", at_most=0.9),
    QualityRule("ellipsis_line_ratio", at_most=0.3),
)


def judge(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Per row: ``doc_id``, the counts behind all signals, the signals out of bounds (``failed``), and ``kept``."""
    judged = docs.selectExpr(
        "doc_id", f"{_build_rules_expr(rules, stop_words)} AS judgement"
    )
    return judged.selectExpr(
        "doc_id",
        "judgement.counts.*",
        "judgement.failed",
        "size(judgement.failed) = 0 AS kept",
    )


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that break no rule, with all their columns."""
    return docs.where(f"size({_build_rules_expr(rules, stop_words)}.failed) = 0")


def _build_rules_expr(rules: Sequence[QualityRule], stop_words: Iterable[str]) -> str:
    """One expression for the whole table of rules. Each intermediate array is bound to a name, and so built once."""
    verdicts = [f"if({rule.broken('counts')}, '{rule.signal}', NULL)" for rule in rules]
    failed = (
        f"array_compact(array({', '.join(verdicts)}))" if rules else EMPTY_STRING_ARRAY
    )
    lines = rf"filter(split(body, '\n'), line -> line NOT RLIKE r'\A{WHITE_SPACE}*+\z')"
    counts = let(
        "words",
        words("body"),
        let("lines", lines, _build_counts_expr("body", "words", "lines", stop_words)),
    )
    counts = let("body", "coalesce(text, '')", counts)
    return let("counts", counts, f"named_struct('counts', counts, 'failed', {failed})")


def _build_counts_expr(
    body: str, all_words: str, lines: str, stop_words: Iterable[str]
) -> str:
    spellings = sorted(
        {
            form
            for word in stop_words
            for form in (word, word.capitalize(), word.upper())
        }
    )
    counts = {
        "n_words": f"size({all_words})",
        "word_chars": f"length(array_join({all_words}, ''))",
        "n_symbols": f"regexp_count({body}, {literal(SYMBOLS)})",
        "n_stop_words": f"size(filter({all_words}, word -> {is_in('word', spellings)}))",
        "n_doubled_words": f"size({_adjacent_duplicates(all_words)})",
        "n_repeat_words": _count_repeated_words(all_words),
        "n_lines": f"size({lines})",
        "n_dup_lines": let(
            "sorted", f"sort_array({lines})", f"size({_adjacent_duplicates('sorted')})"
        ),
        "n_bullet_lines": rf"size(filter({lines}, line -> line RLIKE r'\A\s*+[-*•‣◦]\s'))",
        "n_ellipsis_lines": f"size(filter({lines}, line -> endswith(line, '...') OR endswith(line, '…')))",
    }
    return f"named_struct({', '.join(f'{literal(name)}, bigint({count})' for name, count in counts.items())})"


def _adjacent_duplicates(values: str) -> str:
    return f"filter({values}, (value, i) -> i > 0 AND value = {values}[i - 1])"


def _count_repeated_words(all_words: str) -> str:
    """How many words lie in a window that occurs twice. Sorting brings equal windows together, in O(n log n).

    Most texts have no two windows with one hash, and so never need the windows themselves.
    """
    starts = f"sequence(0, size({all_words}) - {REPEAT_WINDOW})"
    places = range(REPEAT_WINDOW)
    window_hash = " ^ ".join(
        f"shiftleft(hashes[i + {place}], {place})" for place in places
    )
    hashes_differ = let(
        "hashes",
        f"transform({all_words}, word -> xxhash64(word))",
        f"size(array_distinct(transform({starts}, i -> {window_hash}))) = size(hashes) - {REPEAT_WINDOW - 1}",
    )
    window = (
        f"concat_ws(' ', {', '.join(f'{all_words}[i + {place}]' for place in places)})"
    )
    has_twin = "this.phrase = get(sorted, i - 1).phrase OR this.phrase = get(sorted, i + 1).phrase"
    repeated_starts = let(
        "sorted",
        f"sort_array(transform({starts}, i -> named_struct('phrase', {window}, 'start', i)))",
        f"sort_array(filter(sorted, (this, i) -> {has_twin}).start)",
    )
    newly_covered = f"transform(found, (start, i) -> least({REPEAT_WINDOW}, start - get(found, i - 1)))"
    covered = let(
        "found",
        repeated_starts,
        f"aggregate({newly_covered}, 0, (total, n) -> total + n)",
    )
    return f"CASE WHEN size({all_words}) <= {REPEAT_WINDOW} THEN 0 WHEN {hashes_differ} THEN 0 ELSE {covered} END"
