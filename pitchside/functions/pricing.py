"""Price shares, favourite classification and price rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Share-of-price-sum thresholds (percent) under which a side counts as the
# pre-match favourite: home first, then away.
HOME_FAV_MAX = 14.1
AWAY_FAV_MAX = 17.1


def price_share(price: str, prices: tuple[str, str, str] = ("home", "draw", "away")) -> Column:
    """``price / (home + draw + away) * 100`` as a double; null if any price is null.

    The share of the price sum is not a probability: a lower share means a
    shorter price, so a stronger side.
    """
    total = F.col(prices[0]) + F.col(prices[1]) + F.col(prices[2])
    return F.try_divide(F.col(price).cast("double"), total.cast("double")) * F.lit(100.0)


def with_price_shares(df, prices: tuple[str, str, str] = ("home", "draw", "away")):
    """Add ``prc_home``, ``prc_draw``, ``prc_away``."""
    return df.withColumns({f"prc_{p}": price_share(p, prices) for p in prices})


def favourite_side(home_max: float = HOME_FAV_MAX, away_max: float = AWAY_FAV_MAX) -> Column:
    """'H' if prc_home <= home_max, else 'A' if prc_away <= away_max, else 'N'."""
    return (F.when(F.col("prc_home") <= home_max, "H")
            .when(F.col("prc_away") <= away_max, "A")
            .otherwise("N"))


def favourite_behind(who_fav: Column, goals_home: Column, goals_away: Column) -> Column:
    """True when the favourite side has strictly fewer goals than the other side."""
    return (F.when(who_fav == "H", goals_home < goals_away)
            .when(who_fav == "A", goals_away < goals_home)
            .otherwise(F.lit(False)))


def round_price_1dp(price: Column) -> Column:
    """Decimal price rounded half-up to one decimal place (1.25 gives 1.3)."""
    return F.round(price.cast("decimal(8,2)"), 1).cast("decimal(8,1)")
