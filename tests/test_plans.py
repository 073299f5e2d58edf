"""Physical plans: no nested loops, cartesian products or Python in the batch jobs."""

import pytest

from deskbook.plans import  quality

BANNED = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
                                 
                                 
                                 quality.mart_checks])
def test_no_slow_operators(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not [b for b in BANNED if b in plan], plan


def test_repartitioning_changes_nothing(spark, small_dir):
    from deskbook.operators import book, marts
    from deskbook.plans.inputs import staged
    s = staged(spark, small_dir)
    a = marts.pnl_by_desk(book.trade_pnl(s.trades, s.stock_bars, s.fx_bars))
    b = marts.pnl_by_desk(book.trade_pnl(s.trades.repartition(3), s.stock_bars.repartition(5),
                                         s.fx_bars))
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
