"""The seven-order golden case end to end: facts, audit, KPIs and the dashboard document."""

import datetime as dt
import json
import os

import pytest

from fretewise.plans import checks, dashboard, etl, reports
from golden import write_golden


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))


def test_fact_rows(spark, golden):
    facts = etl.star_schema_etl(spark, golden, os.path.join(golden, "published"))
    got = [(r.sk_pedido, r.sk_cliente, r.sk_transportadora, r.dt_entrega_efetiva, r.lead_time_dias, r.flg_atraso)
           for r in facts.orderBy("sk_pedido").collect()]
    assert got == [
        (1, 1, 2, dt.date(2024, 3, 9), 5, 0),
        (2, 2, 3, dt.date(2024, 1, 20), 10, 1),
        (3, 1, 3, dt.date(2024, 3, 15), 6, 1),
        (4, 3, 1, dt.date(2024, 3, 1), 4, 0),
        (5, 3, 1, dt.date(2024, 1, 14), 4, 0),
        (6, 4, 2, dt.date(2025, 1, 9), 4, 0),
    ]


def test_audit(spark, golden):
    audit = {r.metric: r.value for r in checks.etl_audit(spark, golden).collect()}
    assert audit == {"oms_rows": 7, "test_rows": 1, "tms_rows": 7, "tms_removed": 1, "null_dates_before_join": 2,
                     "null_dates_after_join": 3, "null_dates_after_imputation": 0, "orphan_reports": 1,
                     "unmatched_orders": 1, "customers": 4, "carriers": 3, "facts": 6, "on_time": 4, "late": 2}


def test_headline_kpis_round_ties_to_even(spark, golden):
    k = reports.headline_kpis(spark, golden).first()
    assert (k.orders, k.lead_time, k.breach_pct, k.cost_per_order, k.cost_orders, k.avg_queue) == (
        6, 5.5, 33.3, 2.2, 5, 166)


def test_dashboard_payload_and_json(spark, golden):
    out = os.path.join(golden, "json")
    payload = dashboard.dashboard_payload(spark, golden, out).first().asDict(recursive=True)
    assert payload["kpis"] == {"leadTime": 5.5, "slaRate": 33.3, "costPerOrder": 2.2, "f1Score": None, "avgQueue": 166}
    assert payload["carriers"] == ["Carrier A", "Carrier B", "Carrier C"]
    assert payload["regions"] == ["Sul", "Sudeste", "Norte", "Nordeste"]
    assert payload["matrix"] == [[4.0, 0.0, 0.0, 0.0], [0.0, 5.0, 4.0, 0.0], [0.0, 6.0, 10.0, 0.0]]
    assert payload["status"] == [{"label": "No prazo", "value": 4, "color": "good"},
                                 {"label": "Em atraso", "value": 2, "color": "bad"}]
    assert payload["delayByCarrier"] == [{"label": "Carrier C", "value": 2}]
    assert payload["monthlySla"] == [{"label": "Mar", "value": 50.0}, {"label": "Jan", "value": 33.3},
                                     {"label": "Feb", "value": 0.0}]
    assert payload["features"] == []
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in sorted(os.listdir(out))
                   if f.startswith("part-"))
    doc = json.loads(text)
    assert doc["kpis"]["f1Score"] is None and "\n  " in text
    assert doc["carriers"][0] == "Carrier A"


def test_customer_region_mismatch_and_missing_dates(spark, golden):
    mism = [(r.id_pedido_oms, r.order_region, r.reported_region) for r in
            reports.customer_region_mismatch(spark, golden).collect()]
    assert mism == [("PED-00003", 3, 1)]
    missing = {r.id_pedido_oms: (r.reason, r.imputed_date) for r in
               checks.orders_missing_delivery_date(spark, golden).collect()}
    assert missing == {"PED-00004": ("blank_date", dt.date(2024, 3, 1)),
                       "PED-00005": ("no_report", dt.date(2024, 1, 14)),
                       "PED-00006": ("unreadable_date", dt.date(2025, 1, 9))}


def test_filtered_kpis_match_the_cube_slices(spark, golden):
    base = etl.reporting_base(spark, golden)
    one = reports.kpis_filtered(base, carriers=["Carrier C"], regions=["Sudeste"]).first()
    cube = {(r.carrier, r.region): r for r in reports.kpi_slices_carrier_region(spark, golden).collect()}
    cell = cube[("Carrier C", "Sudeste")]
    assert (one.orders, one.lead_time, one.breach_pct) == (cell.orders, cell.lead_time, cell.breach_pct)
    assert reports.kpis_filtered(base).first().orders == cube[("ALL", "ALL")].orders == 6
