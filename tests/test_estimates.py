"""Tests comparing sketch- and sample-based estimates with exact results."""

import pandas as pd
import pytest
from framelytics.plans import models
from framelytics.plans.snapshot import read_table
from framelytics.schemas import DETECTION_EVENTS
from tests.comparing import collect_dicts, run_sql, collect_sorted_tuples


def compute_exact_result(sql, snapshot):
    columns, rows = run_sql(sql, snapshot)
    return pd.DataFrame(rows, columns=columns)


def assert_near_rank(values, estimate, percentile):
    assert estimate in set(values)
    assert (
        100 * (values < estimate).mean() <= percentile + 0.1
        and 100 * (values <= estimate).mean() >= percentile - 0.1
    )


def test_approx_latency_percentiles_are_within_rank_tolerance(spark, snapshot):
    latency_sql = """SELECT model_name, scored_at::DATE AS scored_date, latency_ms,
                      (epoch_us(scored_at) - epoch_us(detected_at)) / 1e6 AS delay_seconds
               FROM model_outputs WHERE latency_ms IS NOT NULL"""
    daily_groups = compute_exact_result(latency_sql, snapshot).groupby(
        ["model_name", "scored_date"]
    )
    rows = collect_dicts(models.approx_latency_percentiles(spark, snapshot))
    assert len(rows) == 3 * len(daily_groups)
    for row in rows:
        group_pdf = daily_groups.get_group((row["model_name"], row["scored_date"]))
        assert row["n_calls"] == len(group_pdf)
        for measure in ("latency_ms", "delay_seconds"):
            assert_near_rank(group_pdf[measure], row[measure], row["pct"])
