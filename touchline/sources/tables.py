"""Batch and streaming readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.schema import require_columns

MATCH_FIELDS = (
    "match_date date, kickoff_time string, home_team string, away_team string, "
    "fthg int, ftag int, ftr string, hthg int, htag int, htr string, hy int, ay int, hr int, ar int"
)

# Required columns for each table. Extra columns are allowed, such as the odds of stored matches.
SCHEMAS = {
    "stored_matches": f"match_id bigint, league string, season string, {MATCH_FIELDS}",
    "season_files": "file_id bigint, league string, file_name string, landed_at timestamp, csv_text string",
    "result_downloads": (
        f"download_id bigint, line_no int, fetched_at timestamp, league string, season string, {MATCH_FIELDS}"
    ),
    "fixture_feeds": (
        "feed_id bigint, league string, season string, fetched_at timestamp, http_status int, json_text string"
    ),
    "team_aliases": "alias_id bigint, league string, feed_name string, team string",
    "prior_ranks": "league string, season string, team string, listed_rank int",
    "published_forecasts": (
        "forecast_id bigint, match_id bigint, model_name string, issued_at timestamp, "
        "p_home double, p_draw double, p_away double"
    ),
    "search_trials": (
        "trial_id bigint, study_id bigint, ways int, trial_no int, trial_state string, started_at timestamp, "
        "learning_rate double, max_depth int, n_estimators int, subsample double, colsample_bytree double, "
        "min_child_weight int, gamma double, reg_lambda double, reg_alpha double, reported_loss double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or folder) and validate that it has the required columns."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(
        df, [field.split()[0] for field in SCHEMAS[name].split(",")], f"table {name}"
    )
    return df


def create_empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Create an empty DataFrame with the table's schema, as a placeholder for an unused input."""
    return spark.createDataFrame([], SCHEMAS[name]).limit(0)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream with its declared schema, ingesting new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a folder, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition `df` if it has fewer partitions than the cluster has cores, to parallelize expensive parsing."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
