"""The setup outcome model on made-up setups."""

import datetime as dt
import math

from pyspark.sql import functions as F

from barwright.operators import setup_model
from barwright.plans import jobs
from barwright.schema import BAR_SCHEMA, SETUPS_SCHEMA

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def labelled(spark, rows):
    """rows: (setup_id, day, pattern, direction, outcome), each a window of one day."""
    at = lambda k: DAY + dt.timedelta(days=k)
    return spark.createDataFrame([(i, "A", "1H", at(d), at(d) + dt.timedelta(hours=5), p, side, o, "me", at(d), None) for i, d, p, side, o in rows], SETUPS_SCHEMA)


def no_bars(spark):
    return spark.createDataFrame([], BAR_SCHEMA)


def test_weights_and_scores_match_a_plain_computation(spark):
    # Spelling variants as hand-labelling produces them.
    rows = [(1, 0, "Double Bottom ", "long", 1), (2, 1, "double_bottom", "Long", 0), (3, 2, "double  bottom", "long", 1), (4, 3, "gap fill", "short", 0),
            (5, 4, "Gap-Fill", "short", None), (6, 5, "double bottom", "long", None), (7, 6, "new thing", None, None)]
    found = setup_model.described(labelled(spark, rows), no_bars(spark))
    weights = setup_model.word_weights(found.where("outcome IS NOT NULL"))
    scores = {r.setup_id: r for r in setup_model.success_scores(found.where("outcome IS NULL"), weights).collect()}

    def score(*counts):  # worked and all, per word; two of the four judged setups worked
        odds = 0.0
        for worked, support in counts:
            expected = 2 * support / 4
            odds += math.log(((worked + expected) / 4) / ((support - worked + expected) / 4))
        return 1 / (1 + math.exp(-odds))

    assert abs(scores[6].score - score((2, 3), (2, 3))) < 1e-12 and scores[6].support == 3
    assert abs(scores[5].score - score((0, 1), (0, 1))) < 1e-12 and scores[5].support == 1
    assert scores[7].score == 0.5 and scores[7].support == 0


def test_holdout_beats_the_overall_rate_and_ignores_what_it_must_not_see(spark):
    patterns = ["flag", "Double Top", "gap", "wedge"]
    rows = [(k, k, patterns[k % 4], "long", int(k % 4 < 2)) for k in range(100)]
    setups = labelled(spark, [*rows, (200, 3, "flag", "long", None), (201, 99, "flag", "long", 2)])
    found = setup_model.holdout_scores(setups, no_bars(spark)).collect()
    assert {r.setup_id for r in found} == set(range(80, 100)) and {r.base_rate for r in found} == {0.5}
    assert sum((r.score - r.outcome) ** 2 for r in found) < 0.2 * sum((r.base_rate - r.outcome) ** 2 for r in found)
    turned = setups.withColumn("outcome", F.when(F.col("setup_id") >= 80, 1 - F.col("outcome")).otherwise(F.col("outcome")))
    again = {r.setup_id: r.score for r in setup_model.holdout_scores(turned, no_bars(spark)).collect()}
    assert all(abs(again[r.setup_id] - r.score) < 1e-12 for r in found)


def test_nothing_to_learn_from(spark):
    one = setup_model.holdout_scores(labelled(spark, [(1, 0, "flag", "long", 1)]), no_bars(spark)).collect()
    assert [tuple(r) for r in one] == [(1, 1, None, None)]
    assert setup_model.holdout_scores(labelled(spark, []), no_bars(spark)).count() == 0


def test_setup_jobs_run_on_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        pending = spark.read.parquet(f"{folder}/labelled_setups.parquet").where("outcome IS NULL").count()
        scored = jobs.setup_outcome_model(spark, folder)
        assert "window_move_pct" in scored.columns and scored.count() == pending
        held_out = jobs.setup_model_holdout(spark, folder)
        assert held_out.columns == ["setup_id", "outcome", "base_rate", "score"] and held_out.where("score NOT BETWEEN 0 AND 1").count() == 0
