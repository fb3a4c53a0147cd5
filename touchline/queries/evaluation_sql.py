"""DuckDB SQL equivalents of the queries in `evaluation`."""

_LATEST = """
forecasts AS (
  SELECT * FROM published_forecasts
  QUALIFY row_number() OVER (PARTITION BY model_name, match_id ORDER BY issued_at DESC, forecast_id DESC) = 1
)"""
EVERY_REVISION = "forecasts AS (SELECT DISTINCT * FROM published_forecasts)"


def _loss(probability: str) -> str:
    return f"-ln(least(greatest({probability}, 1e-15), 1 - 1e-15))"


_USABLE = """
usable AS (
  SELECT *, if(p_draw IS NULL, 2, 3) AS ways, if(p_draw IS NULL, ['A', 'H'], ['A', 'D', 'H']) AS classes,
         if(p_draw IS NULL, [p_away, p_home], [p_away, p_draw, p_home]) AS chances
  FROM forecasts WHERE p_home BETWEEN 0 AND 1 AND p_away BETWEEN 0 AND 1 AND (p_draw IS NULL OR p_draw BETWEEN 0 AND 1)
)"""

SCORED = f"""{_USABLE}, scored AS (
  SELECT *, list_position(classes, ftr) - 1 AS label, list_position(chances, list_max(chances)) - 1 AS prediction,
         classes[prediction + 1] AS predicted, label = prediction AS correct, chances[label + 1] AS p_true,
         {_loss("p_true")} AS loss
  FROM usable JOIN stored_matches USING (match_id) WHERE list_contains(classes, ftr)
), all_pairs AS (
  SELECT *, (outcome = ftr)::INTEGER AS hit
  FROM (SELECT *, unnest(classes) AS outcome, unnest(chances) AS p FROM scored)
), pairs AS (
  SELECT * FROM all_pairs WHERE ways = 3 OR outcome = 'H'
)"""

_WITH_SCORED = f"WITH {_LATEST}, {SCORED}"

SCORED_FORECASTS = f"""{_WITH_SCORED}
SELECT model_name, match_id, forecast_id, ways, league, season, ftr, predicted, label, prediction, correct, p_true, loss
FROM scored"""

_MARGINS = """
margins AS (
  SELECT model_name, ways, outcome, sum(hit)::BIGINT AS support, count(*) FILTER (predicted = outcome) AS called,
         count(*) FILTER (correct AND hit = 1) AS hits
  FROM all_pairs GROUP BY ALL
)"""

COMPARE_MODELS = f"""{_WITH_SCORED}, {_MARGINS}
SELECT model_name, ways, n, c / n AS accuracy,
       coalesce((c * n - pt) / nullif(sqrt((n * n - pp)::DOUBLE * (n * n - tt)), 0), 0) AS mcc,
       log_loss, squares / n AS brier
FROM (SELECT model_name, ways, count(*) AS n, avg(loss) AS log_loss FROM scored GROUP BY ALL)
NATURAL JOIN (SELECT model_name, ways, sum((p - hit) ** 2) AS squares FROM pairs GROUP BY ALL)
NATURAL JOIN (SELECT model_name, ways, sum(hits) AS c, sum(called * support) AS pt, sum(called * called) AS pp,
                     sum(support * support) AS tt FROM margins GROUP BY ALL)"""

LEAGUE_SEASON_SCORECARD = f"""{_WITH_SCORED}
SELECT model_name, ways, league, season, count(*) AS n, avg(correct::INTEGER) AS accuracy, avg(loss) AS log_loss,
       entropy(ftr) * ln(2) AS no_skill_loss, list_max(map_values(histogram(ftr))) / count(*) AS majority_share
FROM scored GROUP BY model_name, ways, league, season"""

CONFUSION_MATRIX = f"""{_WITH_SCORED}
SELECT model_name, ways, outcome AS actual, guess AS predicted,
       count(*) FILTER (ftr = outcome AND predicted = guess) AS n, n / count(*) AS total_share
FROM (SELECT *, unnest(classes) AS guess FROM all_pairs) GROUP BY model_name, ways, outcome, guess"""

CLASS_REPORT = f"""{_WITH_SCORED}, {_MARGINS}, per_class AS (
  SELECT model_name, ways, outcome, if(called = 0, 0, hits / called) AS class_precision,
         if(support = 0, 0, hits / support) AS class_recall,
         if(hits = 0, 0, 2 * class_precision * class_recall / (class_precision + class_recall)) AS f1, support
  FROM margins
)
SELECT * FROM per_class
UNION ALL
SELECT model_name, ways, 'macro', avg(class_precision), avg(class_recall), avg(f1), sum(support)::BIGINT
FROM per_class GROUP BY model_name, ways
UNION ALL
SELECT model_name, ways, 'weighted', weighted_avg(class_precision, support), weighted_avg(class_recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM per_class GROUP BY model_name, ways"""

BRIER_BY_CLASS = f"""{_WITH_SCORED}
SELECT model_name, ways, outcome, count(*) AS n, sum(hit)::BIGINT AS positives, avg((p - hit) ** 2) AS brier
FROM pairs GROUP BY ALL"""

PAIRED_MODEL_COMPARISON = f"""{_WITH_SCORED}
SELECT ways, a.model_name AS model_a, b.model_name AS model_b, count(*) AS n,
       count(*) FILTER (a.correct AND b.correct) AS both_right,
       count(*) FILTER (a.correct AND NOT b.correct) AS only_a_right,
       count(*) FILTER (b.correct AND NOT a.correct) AS only_b_right,
       avg(a.loss) AS log_loss_a, avg(b.loss) AS log_loss_b
FROM scored a JOIN scored b USING (match_id, ways) WHERE a.model_name < b.model_name GROUP BY ALL"""

FORECASTS_VERSUS_MARKET = f"""{_WITH_SCORED}
SELECT model_name, ways, season, count(*) AS n, avg(loss) AS log_loss,
       avg({_loss("implied[label + 1] / list_sum(implied)")}) AS market_log_loss
FROM (SELECT *, [1 / odds FOR odds IN if(ways = 2, [avg_a, avg_h], [avg_a, avg_d, avg_h])
                 IF isfinite(odds) AND odds > 1] AS implied FROM scored)
WHERE len(implied) = ways GROUP BY ALL"""

_PERCENTAGES = f"""{_USABLE}, tenths AS (
  SELECT *, [round_even(p * 100 * 10, 0)::INTEGER FOR p IN [p_home, p_draw, p_away]] AS t FROM usable
), percentages AS (
  SELECT *, if(ways = 3, 1000 - list_sum(t), 0)::INTEGER AS residual_tenths, list_position(t, list_max(t)) AS largest,
         (t[1] + if(largest = 1, residual_tenths, 0)) / 10 AS pct_home,
         (t[2] + if(largest = 2, residual_tenths, 0)) / 10 AS pct_draw,
         (t[3] + if(largest = 3, residual_tenths, 0)) / 10 AS pct_away
  FROM tenths
)"""

FORECAST_PERCENTAGES = f"""
WITH {EVERY_REVISION}, {_PERCENTAGES}
SELECT forecast_id, match_id, model_name, pct_home, pct_draw, pct_away, residual_tenths
FROM percentages WHERE ways = 3"""

FORECAST_DISPLAY_LINES = f"""
WITH {_LATEST}, {_PERCENTAGES}
SELECT model_name, match_id, ways, league, match_date,
       if(ways = 3,
          printf('%s: %.1f%% - Empate: %.1f%% - %s: %.1f%%', home_team, pct_home, pct_draw, away_team, pct_away),
          printf('%s: %4.1f%% - %s: %4.1f%%', home_team, pct_home, away_team, pct_away)) AS display_line
FROM percentages JOIN stored_matches USING (match_id) WHERE ftr IS NULL"""

_CURVE = """
curve AS (
  SELECT model_name, ways, outcome, row_number() OVER falling AS point_no, p AS threshold,
         (sum(count(*)) OVER falling)::BIGINT AS flagged, (sum(sum(hit)) OVER falling)::BIGINT AS hits,
         hits / flagged AS precision_at,
         coalesce(hits / nullif(sum(sum(hit)) OVER (PARTITION BY model_name, ways, outcome), 0), 1) AS recall_at
  FROM pairs GROUP BY model_name, ways, outcome, p
  WINDOW falling AS (PARTITION BY model_name, ways, outcome ORDER BY p DESC)
)"""

PRECISION_RECALL_CURVE = f"""{_WITH_SCORED}, {_CURVE}
SELECT * FROM curve UNION ALL SELECT DISTINCT model_name, ways, outcome, 0, NULL::DOUBLE, 0, 0, 1, 0 FROM curve"""

AVERAGE_PRECISION = f"""{_WITH_SCORED}, {_CURVE}
SELECT model_name, ways, outcome, max(flagged) AS n, max(hits) / max(flagged) AS prevalence,
       sum(precision_at * rise) AS avg_precision
FROM (SELECT *, recall_at - lag(recall_at, 1, 0) OVER (PARTITION BY model_name, ways, outcome ORDER BY point_no) AS rise
      FROM curve)
GROUP BY ALL"""

_CALIBRATION = """len([edge FOR edge IN range(1, 10) IF edge / 10 < p])::INTEGER AS bin_no, count(*) AS n,
       avg(p) AS mean_probability, avg(hit) AS observed_rate"""

CALIBRATION_BY_CLASS = f"{_WITH_SCORED} SELECT model_name, ways, outcome, {_CALIBRATION} FROM pairs GROUP BY ALL"

CALIBRATION_POOLED = f"{_WITH_SCORED} SELECT model_name, {_CALIBRATION} FROM pairs WHERE ways = 3 GROUP BY ALL"

PROBABILITY_HISTOGRAM = f"""{_WITH_SCORED}
SELECT model_name, ways, outcome, bin_no::INTEGER AS bin_no,
       count(*) FILTER (p >= bin_no / 10 AND (p < (bin_no + 1) / 10 OR bin_no = 9)) AS n
FROM (
  SELECT *, unnest(range(10)) AS bin_no
  FROM (SELECT model_name, ways, outcome, p FROM pairs
        UNION ALL SELECT model_name, ways, 'all', p FROM pairs WHERE ways = 3)
) GROUP BY model_name, ways, outcome, bin_no"""

_PARAMETERS = (
    "learning_rate, max_depth, n_estimators, subsample, colsample_bytree, "
    "min_child_weight, gamma, reg_lambda, reg_alpha"
)
_WITH_TRIALS = "WITH usable AS (SELECT * FROM search_trials WHERE trial_state = 'COMPLETE' AND isfinite(reported_loss))"

BEST_TRIALS = f"""{_WITH_TRIALS}
SELECT study_id, trials, coalesce(n, 0) AS usable_trials, trial_id, trial_no, ways, reported_loss, {_PARAMETERS}
FROM (SELECT study_id, count(*) AS trials FROM search_trials GROUP BY ALL)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY study_id) AS n FROM usable
           QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY reported_loss, trial_no, trial_id) = 1)
  USING (study_id)"""

SEARCH_HISTORY = f"""{_WITH_TRIALS}
SELECT *, row_number() OVER plateau = 1 AS improved, (row_number() OVER plateau)::INTEGER - 1 AS trials_since_best
FROM (SELECT trial_id, study_id, trial_no, reported_loss,
             min(reported_loss) OVER (PARTITION BY study_id ORDER BY trial_no, trial_id) AS best_loss FROM usable)
WINDOW plateau AS (PARTITION BY study_id, best_loss ORDER BY trial_no, trial_id)"""

SEARCH_SLICES = f"""{_WITH_TRIALS}
SELECT study_id, parameter_name, parameter_value::DOUBLE AS parameter_value, count(*) AS trials,
       min(reported_loss) AS min_loss, avg(reported_loss) AS mean_loss, min(trial_no) AS first_trial_no
FROM usable UNPIVOT (parameter_value FOR parameter_name IN ({_PARAMETERS})) GROUP BY ALL"""
