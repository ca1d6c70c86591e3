"""Which series move first: correlation of each series' move with the next move of
every other one."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxpanel.session import materialize, ship_package

#: Series of a block.  A task holds two blocks, a few hundred MB with 15 years of days.
#: Every series is sent out once for each block, so few large blocks shuffle less.
BLOCK = 512

_FOUND = "currency string, country string, leader_currency string, leader_country string, n_days bigint, correlation double, strength double"


def _by_day(series: pd.DataFrame, column: str, days: np.ndarray) -> np.ndarray:
    """One column per series, one row per day; NaN where it has no value.  Values are
    counted from the series' mean, which keeps the sums of products precise."""
    values = np.full((len(days), len(series)), np.nan)
    for i, (dates, found) in enumerate(zip(series["days"], series[column])):
        found = np.asarray(found, dtype=float)
        there = ~np.isnan(found)
        values[np.searchsorted(days, dates), i] = found - (found[there].mean() if there.any() else 0.0)
    return values


def strongest_leaders(leaders: pd.DataFrame, followers: pd.DataFrame, top_k: int, min_days: int) -> pd.DataFrame:
    """For each follower its ``top_k`` leaders among those given, by matrix products."""
    leaders = leaders.sort_values(["currency", "country"], ignore_index=True)
    days = np.unique(np.concatenate([*leaders["days"], *followers["days"]]))
    x, y = _by_day(leaders, "move", days), _by_day(followers, "next_move", days)
    has_x, has_y = (~np.isnan(m) * 1.0 for m in (x, y))
    x, y = np.nan_to_num(x), np.nan_to_num(y)
    n, sum_x, sum_y = has_x.T @ has_y, x.T @ has_y, has_x.T @ y
    square_x, square_y = (x**2).T @ has_y, has_x.T @ y**2
    spread_x, spread_y = n * square_x - sum_x**2, n * square_y - sum_y**2
    usable = (n >= min_days) & (spread_x > 1e-12 * n * square_x) & (spread_y > 1e-12 * n * square_y)  # neither is constant
    names = [list(zip(side["currency"], side["country"])) for side in (leaders, followers)]
    with np.errstate(invalid="ignore", divide="ignore"):
        correlation = np.clip((n * (x.T @ y) - sum_x * sum_y) / np.sqrt(spread_x) / np.sqrt(spread_y), -1, 1)
    strength = np.where(usable, np.round(np.abs(correlation), 9), -1)
    found = []
    for j, follower in enumerate(names[1]):
        order = np.argsort(-strength[:, j], kind="stable")[: top_k + 1]
        best = [i for i in order if strength[i, j] >= 0 and names[0][i] != follower][:top_k]
        found += [(*follower, *names[0][i], int(n[i, j]), correlation[i, j], strength[i, j]) for i in best]
    return pd.DataFrame(found, columns=[field.split()[0] for field in _FOUND.split(", ")])


def series_leads(panel: DataFrame, top_k: int = 5, min_days: int = 100) -> DataFrame:
    """For each series of a repaired ``panel`` (one row per series and day) the ``top_k``
    others whose one-day return is most correlated with its own next one, over at least
    ``min_days`` common days.  Pairs where either side is constant are left out.

    Every series is one row of arrays, no longer than the calendar.  Each two blocks of
    series are a task of their own, which looks for leaders in both and passes on ``top_k``
    of each block per follower."""
    ship_package(panel.sparkSession)
    move = F.coalesce("pct_change_1d", F.lit(math.nan)).alias("move")
    moves = F.array_sort(F.collect_list(F.struct(F.unix_date("date").alias("days"), move))).alias("moves")
    listed = panel.groupBy("currency", "country").agg(moves)
    series = materialize(listed.select("currency", "country", "moves.days", "moves.move"), "series")
    blocks = max(1, -(-series.count() // BLOCK))
    own, every = F.pmod(F.hash("currency", "country"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    sent = series.select("*", own.alias("block"), every.alias("other"))

    def of_blocks(key: tuple[int, int], found: pd.DataFrame) -> pd.DataFrame:
        found["next_move"] = [np.append(moves[1:], math.nan) for moves in found["move"]]
        one, other = (found[found["block"] == block] for block in key)
        if one.empty or other.empty:
            return pd.DataFrame({field.split()[0]: [] for field in _FOUND.split(", ")})
        leaders = [strongest_leaders(one, other, top_k, min_days)]
        if key[0] != key[1]:
            leaders.append(strongest_leaders(other, one, top_k, min_days))
        return pd.concat(leaders)

    pairs = sent.groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    best = Window.partitionBy("currency", "country").orderBy(F.desc("strength"), "leader_currency", "leader_country")
    ranked = pairs.applyInPandas(of_blocks, _FOUND).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= top_k).select(
        "currency", "country", "rank", "leader_currency", "leader_country", "n_days", "correlation"
    )
