"""Models: clusters are stable (every ticker sits nearest its own centre); direction model learns a signal."""

import random

from pyspark.sql import functions as F

from stockyard.plans import modeling


def made_up_stats(spark, tickers=40, years=12, seed=3):
    # invented ticker-years: two regimes of return and volatility
    rnd = random.Random(seed)
    rows = []
    for t in range(tickers):
        calm = t % 2 == 0
        for y in range(2000, 2000 + years):
            change = rnd.gauss(5 if calm else -5, 2 if calm else 30)
            low = 10 + rnd.random()
            rows.append((f"T{t:03d}", f"Co {t}", y, change, low, low * (1.1 if calm else 2.0), 1000.0 + t))
    return spark.createDataFrame(rows, "ticker string, name string, year int, percent_change double, "
                                       "min_price double, max_price double, avg_volume double")


def test_clusters_are_stable(spark):
    out = modeling.ticker_return_clusters(made_up_stats(spark), k=2).collect()
    assert len(out) == 40
    by_regime = {}
    for r in out:
        by_regime.setdefault(int(r.ticker[1:]) % 2, set()).add(r.cluster)
    assert all(len(c) == 1 for c in by_regime.values()) and by_regime[0] != by_regime[1]


def test_direction_model_held_out_accuracy(spark):
    # next year's change follows this year's sign in the invented data, so the model can learn it
    rnd = random.Random(9)
    rows = []
    for t in range(60):
        change = rnd.uniform(-20, 20)
        for y in range(2000, 2012):
            rows.append((f"T{t:02d}", "Co", y, change, 10.0, 12.0, 1000.0))
            change = abs(rnd.uniform(1, 20)) * (1 if change > 0 else -1)
    stats = spark.createDataFrame(rows, "ticker string, name string, year int, percent_change double, "
                                        "min_price double, max_price double, avg_volume double")
    scored = modeling.next_year_direction_model(stats, train_before=2008)
    held_out = scored.where((F.col("year") >= 2008) & F.col("next_year_up").isNotNull()).collect()
    accuracy = sum(r.predicted_up == r.next_year_up for r in held_out) / len(held_out)
    assert accuracy > 0.9
    assert scored.count() == stats.count()
