"""A synthetic feature table in which only two features are predictive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.models.settings import Settings
from touchline.schema import ALL_FEATURES, without
from touchline.sources.scratch import materialize

FAST_HYPERPARAMETERS = Settings(
    n_estimators=12,
    max_depth=3,
    subsample=0.9,
    colsample_bytree=0.9,
    min_child_weight=6,
    gamma=3.0,
)


def make_learnable_features(spark: SparkSession, num_rows: int = 14_000) -> DataFrame:
    """Generate features for four leagues across seasons 17-18 to 26-27.

    One league is large, one is small, one has only home wins and one has no results.
    """

    def uniform_expr(salt: str) -> str:
        return f"(pmod(xxhash64(id, '{salt}'), 10000) / 10000D)"

    noise_features = without(ALL_FEATURES, "ppg_diff", "form_diff")
    features_df = spark.range(0, num_rows, 1, 4).selectExpr(
        "id AS match_id",
        """CASE WHEN id < 5 THEN 'unplayed' WHEN id < 90 THEN 'one-sided'
                WHEN id < 900 THEN 'small' ELSE 'large' END AS league""",
        "concat(17 + id % 10, '-', 18 + id % 10) AS season",
        *(
            "DATE '2024-08-01' AS match_date",
            "string(NULL) AS kickoff_time",
            "'A' AS home_team",
            "'B' AS away_team",
        ),
        *("int(nullif(id % 3, 2)) AS hthg", "0 AS htag"),
        *(
            f"int({uniform_expr(name)} * {n % 3 * 4}) AS {name}"
            for n, name in enumerate(noise_features, 1)
        ),
        f"{uniform_expr('ppg')} * 4 - 2 AS ppg_diff",
        f"{uniform_expr('form')} * 2 - 1 AS form_diff",
        f"ppg_diff + form_diff + {uniform_expr('luck')} * 5 - 2.2 AS edge",
        """CASE WHEN league = 'unplayed' OR id % 41 = 0 THEN NULL WHEN id % 997 = 0 THEN 'h'
                WHEN league = 'one-sided' OR edge > 0.6 THEN 'H' WHEN edge < -0.6 THEN 'A' ELSE 'D' END AS ftr""",
    )
    return materialize(features_df.drop("edge"), "features")
