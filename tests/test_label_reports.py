"""Label reports against labels formatted in plain Python from the same figures."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from closebook.plans import jobs


def _money(value):
    if value is None:
        return None
    return f"₹{int(Decimal(value).quantize(Decimal(1), rounding=ROUND_HALF_EVEN)):,}"


def _millions(value):
    if value is None:
        return None
    tenths = (Decimal(value) / Decimal(1_000_000)).quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN)
    return f"₹{abs(tenths) if tenths == 0 else tenths}M"


def test_kpi_display_labels(spark, data_root):
    for tables in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        kpi = jobs.executive_kpis(spark, tables).first()
        labels = jobs.kpi_display_labels(spark, tables).first()
        rate = None if kpi.collection_rate is None else f"{round(kpi.collection_rate * 10) / 10:.1f}%"
        assert tuple(labels) == (
            _money(kpi.total_revenue),
            _money(kpi.total_expense),
            _money(kpi.net_profit),
            _money(kpi.overdue_ar),
            rate,
            kpi.top_cost_centre,
            f"{kpi.gl_postings:,}",
            f"{kpi.ar_invoices:,}",
        )


def test_account_balance_chart_data(spark, data_root):
    for tables in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        balances = jobs.trial_balance(spark, tables).collect()
        ordered = sorted(
            balances,
            key=lambda r: (r.balance is None, r.balance or 0, r.gl_account is None, r.gl_account or ""),
        )
        expected = [
            (
                i,
                r.gl_account,
                r.gl_desc,
                None if r.balance is None else float(r.balance) / 1_000_000,
                None if r.balance is None else r.balance >= 0,
                _millions(r.balance),
            )
            for i, r in enumerate(ordered, start=1)
        ]
        got = [tuple(r) for r in jobs.account_balance_chart_data(spark, tables).collect()]
        assert len(got) == len(expected)
        for g, e in zip(got, expected):
            assert g[:3] == e[:3] and g[4:] == e[4:]
            assert (g[3] is None and e[3] is None) or abs(g[3] - e[3]) < 1e-9
