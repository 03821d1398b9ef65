"""Document quality rules with cutoffs calibrated on labelled data, in pure Spark SQL.

Documents that fail the fixed base rules are always rejected. Each additional rule has a grid of
cutoffs from lenient to strict, and one is selected for each stratum of the corpus:

1. For every strictness level, count the good labelled documents that any rule would reject.
2. A level is certified if the exact binomial (Clopper-Pearson) upper bound on its false rejection
   rate is within ``max_false_rejection``. Levels are nested, so they need no multiple-testing
   correction; the significance level is divided among the strata (Bonferroni).
3. For each rule, select the most lenient certified level that best separates good documents from
   bad. Relaxing a rule rejects fewer documents, so the guarantee still holds.

With probability ``confidence``, in all strata simultaneously, the additional rules reject at most
``max_false_rejection`` of the good documents that pass the base rules. This assumes the labelled
documents are a random sample of their stratum. Strata with too few labels use only the base rules.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskmill.functions.sql import (
    aggregate,
    array_of,
    with_columns,
    with_column_no_inline,
    literal,
    format_column_list,
    project,
    build_struct,
)
from riskmill.llm.frames import select_ids_for_join, stored, materialise_with_metrics
from riskmill.llm.words import WORD_PATTERN
from riskmill.sources.scratch import checkpoint_with_stats

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

_BISECTION_STEPS = 40


@dataclass(frozen=True)
class QualityRule:
    """Reject a document whose ``measure``, a SQL expression over ``MEASURES``, crosses a cutoff.

    Cutoffs are geometrically spaced from ``lenient`` to ``strict``. Decreasing cutoffs reject
    values above them; increasing cutoffs reject values below. A value equal to the cutoff passes.
    """

    name: str
    measure: str
    lenient: float
    strict: float

    def cutoffs(self, num_levels: int) -> list[float]:
        """Return the cutoff for each strictness level, starting at level 1."""
        ratio = self.strict / self.lenient
        return [
            self.lenient * ratio ** (step / max(num_levels - 1, 1))
            for step in range(num_levels)
        ]

    def rejects(self, cutoff: str) -> str:
        """Return the SQL rejection predicate, which evaluates to null if the cutoff is null."""
        return f"({self.measure}) {'>' if self.strict < self.lenient else '<'} {cutoff}"


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", lenient=0.4, strict=0.02),
    QualityRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", lenient=0.7, strict=0.15
    ),
    QualityRule(
        "repeated_words",
        "try_divide(n_repeat_words, n_words)",
        lenient=0.2,
        strict=0.08,
    ),
    QualityRule("long_words", "try_divide(word_chars, n_words)", lenient=20, strict=7),
    QualityRule(
        "short_words", "try_divide(word_chars, n_words)", lenient=1.5, strict=3.5
    ),
)


@dataclass(frozen=True)
class RiskControl:
    """Calibration settings: rules, stratification columns and the per-stratum risk guarantee."""

    rules: tuple[QualityRule, ...] = RULES
    strata: tuple[str, ...] = ("lang",)
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    levels: int = 12

    def __post_init__(self):
        if not (
            0 < self.max_false_rejection < 1
            and 0.5 < self.confidence < 1
            and self.rules
        ):
            raise ValueError(
                "expected rules, a share within (0, 1) and a confidence in (0.5, 1)"
            )


def evaluate_quality(
    documents: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Calibrate the quality rules on ``labels`` and evaluate every document against them.

    Returns ``doc_id``, the ``MEASURES``, ``base_failed``, ``kept`` and ``failed_rules`` per row.

    ``labels`` has ``doc_id`` and ``quality``: 1 for good, 0 for bad. Other values, nulls and
    conflicting labels are ignored, and a duplicated document counts once during calibration.

    Null or empty text has no words and fails the base rules; long text is not truncated. Null is a
    valid stratum value. Duplicate rows and rows with a null id are each evaluated. Without labels,
    only the base rules apply. Other columns are ignored.
    """
    measures = stored(_compute_measures(documents, control).drop("document"))
    results = _apply_quality_rules(
        measures, _fit_thresholds(measures, labels, control), control
    )
    *count_columns, line_count_column = MEASURES
    return results.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        line_count_column,
        "failed_rules",
    )


def calibrate_thresholds(
    documents: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Return one row of thresholds per certified stratum, measuring only labelled documents.

    ``cutoffs`` has one entry per rule, null if the rule is disabled. ``risk_bound`` is the upper
    bound on the false rejection rate at ``certified_level``, based on ``good_rejected`` out of
    ``good_documents``.
    """
    labelled = documents.join(select_ids_for_join(labels), "doc_id", "left_semi")
    return _fit_thresholds(
        stored(_compute_measures(labelled, control).drop("document")), labels, control
    )


def keep_good_documents(
    documents: DataFrame, thresholds: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Return rows that pass ``thresholds`` from ``calibrate_thresholds``, keeping all columns."""
    results = _apply_quality_rules(
        _compute_measures(documents, control), thresholds, control
    )
    return results.filter("kept").select("document.*")


def _compute_measures(documents: DataFrame, control: RiskControl) -> DataFrame:
    """Wrap each row in a ``document`` struct and add its id, stratum and measures (no shuffle)."""
    df = project(
        documents,
        document="struct(*)",
        doc_id="bigint(doc_id)",
        stratum=f"to_json(struct({format_column_list(control.strata)}))",
        text="coalesce(string(text), '')",
    )
    word_regex = f"r'{WORD_PATTERN}'"
    window_size = WINDOW_WORDS
    df = with_columns(
        df,
        words=f"regexp_extract_all(text, {word_regex}, 0)",
        lines=rf"filter(split(text, '\n'), line -> line RLIKE {word_regex})",
    )
    window_hash_expr = f"xxhash64({', '.join(f'words[at + {offset}]' for offset in range(window_size))})"
    df = with_columns(
        df,
        windows=f"""IF(size(words) < {window_size}, array(),
            transform(sequence(0, size(words) - {window_size}), at -> {window_hash_expr}))""",
    )
    measures = build_struct(
        n_words="size(words)",
        word_chars="length(concat_ws('', words))",
        n_symbols=f"regexp_count(text, '[{SYMBOLS}]')",
        n_dup_lines="size(lines) - size(array_distinct(lines))",
        n_repeat_words=f"IF(size(array_distinct(windows)) = size(windows), 0, {_count_repeated_words()})",
        n_lines="size(lines)",
    )
    df = project(
        with_column_no_inline(df, "measures", measures),
        "document",
        "doc_id",
        "stratum",
        **{name: f"bigint(measures.{name})" for name in MEASURES},
    )
    too_repetitive = f"100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return with_columns(df, base_failed=f"n_words < {MIN_WORDS} OR {too_repetitive}")


def _bind_variable(name: str, value: str, expression: str) -> str:
    """Bind ``value`` to ``name`` in ``expression`` so it is evaluated once, even inside lambdas."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def _count_repeated_words() -> str:
    """Return SQL counting the words in repeated ``windows``. Sorting makes duplicates adjacent."""
    sorted_windows = "sort_array(transform(windows, (key, at) -> named_struct('key', key, 'at', at)))"
    repeated_windows = """filter(ordered,
        (entry, i) -> entry.key = get(ordered, i - 1).key OR entry.key = get(ordered, i + 1).key)"""
    window_starts = _bind_variable(
        "ordered", sorted_windows, f"sort_array({repeated_windows}.at)"
    )
    return f"""aggregate({window_starts}, named_struct('words', 0, 'reach', 0),
        (so_far, at) -> named_struct(
            'words', so_far.words + at + {WINDOW_WORDS} - greatest(at, so_far.reach),
            'reach', at + {WINDOW_WORDS})).words"""


def binomial_cdf(successes: str, trials: str, probability: str) -> str:
    """Return SQL for the exact binomial CDF at ``successes``, summed in log space."""
    first_log_term = f"{trials} * log1p(-{probability})"
    log_term = f"so_far.term + ln(({trials} - k + 1) / k * {probability} / (1 - {probability}))"
    log_total = f"greatest(so_far.total, {log_term}) + log1p(exp(-abs(so_far.total - ({log_term}))))"
    return f"""exp(aggregate(IF({successes} = 0, array(), sequence(1, {successes})),
        named_struct('term', {first_log_term}, 'total', {first_log_term}),
        (so_far, k) -> named_struct('term', {log_term}, 'total', {log_total})).total)"""


def binomial_upper_bound(successes: str, trials: str, alpha: float) -> str:
    """Return SQL for the one-sided Clopper-Pearson bound, found by bisection and rounded up."""
    midpoint = "(below + pow(0.5D, bit))"
    return f"""aggregate(sequence(1, {_BISECTION_STEPS}), 0D, (below, bit) ->
        IF({binomial_cdf(successes, trials, midpoint)} > {literal(alpha)}, {midpoint}, below))
        + {literal(math.ldexp(1, -_BISECTION_STEPS))}"""


def _fit_thresholds(
    measures: DataFrame, labels: DataFrame, control: RiskControl
) -> DataFrame:
    rejections, metrics = materialise_with_metrics(
        _count_rejections(measures, labels, control), strata="count_if(level = 1)"
    )
    alpha = (1 - control.confidence) / max(metrics["strata"], 1)
    max_risk = literal(control.max_false_rejection)
    # This binomial test is equivalent to checking the upper bound. Counts at or above the mean
    # cannot pass, so skip computing the CDF for them.
    p_value = binomial_cdf("good_rejected", "good_documents", max_risk)
    certified = rejections.filter(
        f"IF(good_rejected < {max_risk} * good_documents, {p_value} <= {literal(alpha)}, false)"
    )
    cutoff_exprs = (
        f"""IF(max(gain_{i}) > 0, element_at({_build_cutoff_array(rule, control)},
            max_by(level, struct(gain_{i}, -level))), NULL)"""
        for i, rule in enumerate(control.rules)
    )
    thresholds = aggregate(
        certified,
        "stratum",
        cutoffs=array_of(cutoff_exprs),
        certified_level="max(level)",
        good_documents="max(good_documents)",
        good_rejected="max(good_rejected)",
    )
    upper_bound = binomial_upper_bound("good_rejected", "good_documents", alpha)
    return with_columns(thresholds, risk_bound=upper_bound)


def _build_cutoff_array(rule: QualityRule, control: RiskControl) -> str:
    return array_of(literal(float(cutoff)) for cutoff in rule.cutoffs(control.levels))


def _count_rejections(
    measures: DataFrame, labels: DataFrame, control: RiskControl
) -> DataFrame:
    """Compute false rejection counts and each rule's gain, per stratum and level.

    A rule's gain is the number of bad documents it rejects minus the number of good ones.
    """
    doc_labels = aggregate(
        labels.filter("quality IN (0, 1)"),
        "doc_id",
        good="min(quality) = 1",
        bad="max(quality) = 0",
    )
    first_reject_levels = {
        f"level_{i}": f"""1 + size(filter({_build_cutoff_array(rule, control)},
            cutoff -> ({rule.rejects("cutoff")}) IS NOT TRUE))"""
        for i, rule in enumerate(control.rules)
    }
    base_passed = project(
        measures.filter("NOT base_failed"), "doc_id", "stratum", **first_reject_levels
    )
    labelled = base_passed.join(doc_labels.filter("good OR bad"), "doc_id").distinct()
    doc_counts = aggregate(
        labelled, "stratum", "good", *first_reject_levels, documents="count(1)"
    )
    any_rejects = " OR ".join(f"{name} <= level" for name in first_reject_levels)
    return aggregate(
        with_columns(doc_counts, level=f"explode(sequence(1, {control.levels}))"),
        "stratum",
        "level",
        good_documents="sum(IF(good, documents, 0))",
        good_rejected=f"sum(IF(good AND ({any_rejects}), documents, 0))",
        **{
            f"gain_{i}": f"sum(IF(level_{i} <= level, IF(good, -documents, documents), 0))"
            for i in range(len(control.rules))
        },
    )


def _apply_quality_rules(
    measures: DataFrame, thresholds: DataFrame, control: RiskControl
) -> DataFrame:
    cutoff_lookup = checkpoint_with_stats(thresholds.select("stratum", "cutoffs"))
    failed_rule_exprs = (
        f"IF({rule.rejects(f'cutoffs[{i}]')}, {literal(rule.name)}, NULL)"
        for i, rule in enumerate(control.rules)
    )
    df = cutoff_lookup.looked_up_by(measures, ["stratum"], "left")
    df = with_columns(df, failed_rules=f"array_compact({array_of(failed_rule_exprs)})")
    return with_columns(df, kept="NOT base_failed AND size(failed_rules) = 0")
