"""Summary metrics for scored forecasts. All are sum-based, so most aggregation happens before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.evaluation.scoring import explode_classes
from touchline.functions.probabilities import clipped_log_loss
from touchline.schema import CLASSES, PROBABILITY_COLUMNS, require_columns

_CLASS_LABELS = CLASSES[3]
_SQUARED_ERRORS = {
    label: f"pow({name} - int(ftr = '{label}'), 2)"
    for label, name in PROBABILITY_COLUMNS.items()
}


def _build_mcc_sql() -> str:
    # Cast counts to double because their squares can overflow a bigint.
    total = "double(count(*))"
    actual = [f"double(count_if(ftr = '{label}'))" for label in _CLASS_LABELS]
    predicted = [f"double(count_if(predicted = '{label}'))" for label in _CLASS_LABELS]

    def dot(left: list[str], right: list[str]) -> str:
        return "(" + " + ".join(f"{a} * {b}" for a, b in zip(left, right)) + ")"

    covariance = f"count_if(correct) * {total} - {dot(predicted, actual)}"
    variance_product = f"({total} * {total} - {dot(predicted, predicted)}) * ({total} * {total} - {dot(actual, actual)})"
    return f"coalesce(try_divide({covariance}, sqrt({variance_product})), 0D)"


_CLASS_SHARE_EXPRS = [f"avg(int(ftr = '{label}'))" for label in _CLASS_LABELS]

METRICS = {
    "n": "count(*)",
    "accuracy": "avg(int(correct))",
    "mcc": _build_mcc_sql(),
    "log_loss": "avg(loss)",
    "brier": f"avg(IF(ways = 3, {' + '.join(_SQUARED_ERRORS.values())}, {_SQUARED_ERRORS['H']}))",
    # Baseline log loss from always predicting the group's class frequencies.
    "no_skill_loss": " + ".join(
        f"IF({share} > 0, {share} * ln(1 / {share}), 0D)"
        for share in _CLASS_SHARE_EXPRS
    ),
    "majority_share": f"greatest({', '.join(_CLASS_SHARE_EXPRS)})",
    "prevalence": "avg(int(ftr = 'H'))",
}
SUMMARY_METRICS = ("n", "accuracy", "mcc", "log_loss", "brier")


def compute_metrics(
    graded: DataFrame, by: Sequence[str], metric_names: Sequence[str] = SUMMARY_METRICS
) -> DataFrame:
    """Compute the selected `METRICS` for each group."""
    return graded.groupBy(*by, "ways").agg(
        *(F.expr(f"{METRICS[name]} AS {name}") for name in metric_names)
    )


def confusion_matrix(graded: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the count and share of the total for each `actual` and `predicted` class, including empty cells."""
    cells = ", ".join(
        f"struct('{actual}' AS actual, '{pred}' AS predicted, count_if(ftr = '{actual}' AND predicted = '{pred}') AS n)"
        for actual, pred in product(_CLASS_LABELS, repeat=2)
    )
    matrices = graded.groupBy(*by, "ways").agg(
        F.expr(f"array({cells}) AS cells"), F.expr("count(*) AS total")
    )
    return (
        matrices.selectExpr("*", "inline(cells)")
        .filter("ways = 3 OR 'D' NOT IN (actual, predicted)")
        .selectExpr(*by, "ways", "actual", "predicted", "n", "n / total AS total_share")
    )


def class_report(graded: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and weighted averages. Undefined values are 0."""

    def build_row_sql(
        outcome: str, precision: str, recall: str, f1: str, support: str
    ) -> str:
        values = f"{precision} AS class_precision, {recall} AS class_recall, {f1} AS f1, {support} AS support"
        return f"struct('{outcome}' AS outcome, {values})"

    supports, scores = [], []
    for label in _CLASS_LABELS:
        true_positives, predicted_count = (
            f"count_if(correct AND ftr = '{label}')",
            f"count_if(predicted = '{label}')",
        )
        support = f"count_if(ftr = '{label}')"
        divisors = (predicted_count, support, f"({predicted_count} + {support}) / 2")
        supports.append(support)
        scores.append(
            [
                f"coalesce(try_divide({true_positives}, {divisor}), 0D)"
                for divisor in divisors
            ]
        )
    # A two-way model scores 0 on the draw class, so that class does not affect the averages.
    macro = [f"({' + '.join(metric)}) / ways" for metric in zip(*scores)]
    weighted = [
        f"({' + '.join(map('{} * {}'.format, metric, supports))}) / count(*)"
        for metric in zip(*scores)
    ]
    report_rows = [
        *(
            build_row_sql(label, *score, support)
            for label, score, support in zip(_CLASS_LABELS, scores, supports)
        ),
        build_row_sql("macro", *macro, "count(*)"),
        build_row_sql("weighted", *weighted, "count(*)"),
    ]
    reports = graded.groupBy(*by, "ways").agg(
        F.expr(f"array({', '.join(report_rows)}) AS lines")
    )
    return reports.selectExpr(*by, "ways", "inline(lines)").filter(
        "ways = 3 OR outcome <> 'D'"
    )


def brier_by_class(graded: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the Brier score (mean squared error of the probability) for each class."""
    return (
        explode_classes(graded, by)
        .groupBy(*by, "ways", "outcome")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(hit) AS positives"),
            F.expr("avg(pow(probability - hit, 2)) AS brier"),
        )
    )


def with_market_loss(graded: DataFrame) -> DataFrame:
    """Add `market_loss`, the log loss implied by mean bookmaker odds. It is null unless every class has valid odds."""
    odds = {"H": "avg_h", "D": "avg_d", "A": "avg_a"}
    require_columns(graded, odds.values(), "the match table")
    implied = {
        label: f"IF({name} > 1 AND {name} < double('inf'), 1 / {name}, NULL)"
        for label, name in odds.items()
    }
    when_clauses = " ".join(
        f"WHEN '{label}' THEN {value}" for label, value in implied.items()
    )
    implied_total = f"{implied['H']} + IF(ways = 3, {implied['D']}, 0) + {implied['A']}"
    market_df = graded.selectExpr(
        "*", f"CASE ftr {when_clauses} END / ({implied_total}) AS market_loss"
    )
    return market_df.withColumn(
        "market_loss",
        F.when(F.col("market_loss").isNotNull(), clipped_log_loss("market_loss")),
    )


def compare_to_market(market_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare model and market log loss on the rows from `with_market_loss` that have both."""
    return (
        market_df.filter("market_loss IS NOT NULL")
        .groupBy("ways", *by)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(loss) AS log_loss"),
            F.expr("avg(market_loss) AS market_log_loss"),
        )
    )


def compare_model_pairs(graded: DataFrame) -> DataFrame:
    """Compare each pair of models on the matches that both forecast.

    Matches are pre-aggregated by which models forecast them and which of those were correct.
    Pairs are generated per aggregated group, not per match, so their number does not scale with the match count.
    """
    # One entry per model, as `graded` has one forecast per model and match.
    scores_by_match = graded.groupBy("ways", "match_id").agg(
        F.expr("sort_array(collect_list(struct(model_name, correct, loss))) AS entries")
    )
    pre_aggregated = (
        scores_by_match.filter("size(entries) > 1")
        .selectExpr(
            "ways",
            "entries.model_name AS panel",
            "entries.correct AS verdicts",
            "inline(entries)",
        )
        .groupBy("ways", "panel", "verdicts", "model_name", "correct")
        .agg(F.expr("count(*) AS matches"), F.expr("sum(loss) AS loss"))
    )
    # Each pair appears twice, once with each model's losses. Count only model A's rows to avoid double counting.
    pairs = pre_aggregated.selectExpr(
        "*", "inline(arrays_zip(panel, verdicts)) AS (rival, rival_correct)"
    )
    pairs = pairs.filter("rival <> model_name").selectExpr(
        "*",
        "least(model_name, rival) AS model_a",
        "greatest(model_name, rival) AS model_b",
        "model_name < rival AS is_a",
    )
    conditions = {
        "n": "true",
        "both_right": "correct AND rival_correct",
        "only_a_right": "correct AND NOT rival_correct",
        "only_b_right": "rival_correct AND NOT correct",
    }
    return pairs.groupBy("ways", "model_a", "model_b").agg(
        *(
            F.expr(f"sum(IF(is_a AND {condition}, matches, 0)) AS {name}")
            for name, condition in conditions.items()
        ),
        F.expr("2 * sum(IF(is_a, loss, 0)) / sum(matches) AS log_loss_a"),
        F.expr("2 * sum(IF(is_a, 0, loss)) / sum(matches) AS log_loss_b"),
    )
