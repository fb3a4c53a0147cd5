"""Expressions over the columns `p_home`, `p_draw` and `p_away`. A null `p_draw` marks a two-way forecast."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities are clipped to [epsilon, 1 - epsilon] before taking the logarithm.
LOG_LOSS_EPSILON = 1e-15
# Display formats for forecasts with and without the draw.
THREE_WAY_FORMAT = "%s: %.1f%% - Empate: %.1f%% - %s: %.1f%%"
TWO_WAY_FORMAT = "%s: %4.1f%% - %s: %4.1f%%"


def ways() -> Column:
    """Return the number of classes in a forecast."""
    return F.expr("IF(p_draw IS NULL, 2, 3)")


def has_valid_probabilities() -> Column:
    """Check that each of the forecast's classes has a probability in [0, 1]. Null and NaN are invalid."""
    return F.expr(
        "(p_home BETWEEN 0 AND 1 AND coalesce(p_draw, 0) BETWEEN 0 AND 1 AND p_away BETWEEN 0 AND 1) IS TRUE"
    )


def most_likely_class() -> Column:
    """Return the class with the highest probability, breaking ties alphabetically."""
    return F.expr(
        "CASE WHEN p_away >= greatest(p_draw, p_home) THEN 'A' WHEN p_draw >= p_home THEN 'D' ELSE 'H' END"
    )


def clipped_log_loss(probability: str) -> Column:
    """Return the negative natural logarithm of the true class's clipped probability."""
    return F.expr(
        f"-ln(greatest(least({probability}, 1 - {LOG_LOSS_EPSILON}D), {LOG_LOSS_EPSILON}D))"
    )


def equal_width_bin(probability: str, bins: int, closed: str) -> Column:
    """Return the zero-based equal-width bin index. `closed` selects the inclusive edge, "left" or "right"."""
    operator = {"left": ">=", "right": ">"}[closed]
    return F.expr(
        " + ".join(
            [
                "0",
                *(
                    f"int({probability} {operator} {edge / bins}D)"
                    for edge in range(1, bins)
                ),
            ]
        )
    )


def _tenths_of_percent_sql(probability: str) -> str:
    return f"int(rint({probability} * 100 * 10))"


def rounded_percentages() -> dict[str, Column]:
    """Return one-decimal percentages that sum to 100.0, plus the rounding adjustment `residual_tenths`.

    The entire residual is added to the largest rounded value, with ties going to home, then draw.
    """
    home, draw, away = map(_tenths_of_percent_sql, ("p_home", "p_draw", "p_away"))
    residual = f"(1000 - {home} - {draw} - {away})"
    largest = f"CASE greatest({home}, {draw}, {away}) WHEN {home} THEN 'home' WHEN {draw} THEN 'draw' ELSE 'away' END"
    percentages = {
        f"pct_{name}": F.expr(
            f"({tenths} + IF({largest} = '{name}', {residual}, 0)) / 10D"
        )
        for name, tenths in (("home", home), ("draw", draw), ("away", away))
    }
    return {**percentages, "residual_tenths": F.expr(residual)}


def three_way_line() -> Column:
    """Format a three-way forecast for display. Requires both team columns and those from `rounded_percentages`."""
    return F.format_string(
        THREE_WAY_FORMAT, "home_team", "pct_home", "pct_draw", "away_team", "pct_away"
    )


def two_way_line(p_home: str = "p_home", p_away: str = "p_away") -> Column:
    """Format a two-way forecast for display, rounding each percentage independently."""
    home, away = (
        F.expr(f"{_tenths_of_percent_sql(probability)} / 10D")
        for probability in (p_home, p_away)
    )
    return F.format_string(TWO_WAY_FORMAT, "home_team", home, "away_team", away)
