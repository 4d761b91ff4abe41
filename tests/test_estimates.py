"""Tests that check sketch-based approximations against exact values."""

from __future__ import annotations

from math import ceil, floor

import pytest

from tests.helpers import run_sql
from twinledger.plans.balance.analysis import QUANTILES, approx_difference_quantiles
from twinledger.plans.balance.completeness import approx_document_coverage
from twinledger.statements import load_statement


@pytest.fixture(params=["supplied", "messy"])
def data_dir(request, data_root, messy):
    return messy if request.param == "messy" else f"{data_root}/sf0.1"


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """select 2 - grouping(bsp_code) - grouping(daily_hot_date), bsp_code, daily_hot_date,
                  count(distinct document) filter (side = 'old'), count(distinct document) filter (side = 'new'),
                  count(distinct document),
                  count(distinct agent_code) filter (side = 'old'), count(distinct agent_code) filter (side = 'new')
           from (select *, air_code || '|' || doc_num as document from bsd_ticket)
           where bsp_code is not null and daily_hot_date is not null
           group by rollup (bsp_code, daily_hot_date)""",
    )
    exact_counts = {row[:3]: row[3:] for row in zip(*exact.to_pydict().values())}
    estimates = {
        row[:3]: row[3:] for row in approx_document_coverage(spark, data_dir).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    for group, expected in exact_counts.items():
        assert estimates[group] == pytest.approx(expected, rel=0.05)


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""select curr_code, measure, list(abs(diff) order by abs(diff))
            from ({load_statement("ticket_measure_diffs")})
            join (select distinct trans_seq, curr_code from bsd_ticket where side = 'new') on trans_seq = new_trans_seq
            group by all""",
    )
    abs_diffs_by_group = {row[:2]: row[2] for row in zip(*exact.to_pydict().values())}
    estimates = approx_difference_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(abs_diffs_by_group)
    for row in estimates:
        values = abs_diffs_by_group[row.curr_code, row.measure]
        assert (row.differences, row.largest) == (len(values), values[-1])
        for name, quantile in QUANTILES.items():
            min_rank = floor((quantile - 0.01) * len(values))
            max_rank = ceil((quantile + 0.01) * len(values))
            assert row[name] in values[max(min_rank - 1, 0) : max_rank]
