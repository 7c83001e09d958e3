"""Batting and bowling rates computed from integer totals."""


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Divide an integer by a count, rounding half away from zero to two decimals. A zero count gives null.

    Rounding uses integer arithmetic to avoid floating-point error: 23 / 40 as a double is just below 0.575.
    """
    hundredths = (
        f"(200L * abs({numerator}) + ({denominator})) div (2L * ({denominator}))"
    )
    return f"CASE WHEN ({denominator}) > 0 THEN if(({numerator}) < 0, -1, 1) * ({hundredths}) / 100D END"


def batting_strike_rate(runs: str, balls: str) -> str:
    """Return runs per hundred balls, or 0 if there are no balls."""
    return f"if(({balls}) > 0, {rounded_ratio(f'100L * ({runs})', balls)}, 0D)"


def economy_rate(runs: str, balls: str) -> str:
    """Return runs per six balls, or 0 if there are no balls."""
    return f"if(({balls}) > 0, {rounded_ratio(f'6L * ({runs})', balls)}, 0D)"


def bowling_average(runs: str, wickets: str) -> str:
    """Return runs per wicket, or null if there are no wickets."""
    return rounded_ratio(runs, wickets)


def bowling_strike_rate(balls: str, wickets: str) -> str:
    """Return balls per wicket, or null if there are no wickets."""
    return rounded_ratio(balls, wickets)


def overs_notation(balls: str) -> str:
    """Convert a ball count to six-ball overs notation, so 20 balls is 3.2. The result is not additive; never sum it."""
    return f"((({balls}) div 6 * 10 + ({balls}) % 6) / 10D)"
