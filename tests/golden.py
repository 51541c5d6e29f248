"""A seven-order golden case, made up for the tests, written as a folder of feed tables.

It covers the SLA boundary, conflicting reports (the later one wins), an
order with no report, blank and unreadable delivery dates, a customer who
moves, a test record, an orphan report and a rounding tie.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fretewise import schemas

OMS_ROWS = [
    (1, "PED-00001", "CLI-9000", "Ana", "São Paulo", "SP", 1, 1, "2024-03-04", "20.00", 1, 100, 0),
    (2, "PED-00002", "CLI-1000", "Bia", "Manaus", "AM", 2, 2, "2024-01-10", "30.00", 2, 400, 2),
    (3, "PED-00003", "CLI-9000", "Ana B", "Recife", "PE", 3, 2, "2024-03-09", "10.00", 3, 250, 5),
    (4, "PED-00004", "CLI-5000", "Caio", "Curitiba", "PR", 0, 0, "2024-02-26", "15.50", 4, 0, 0),
    (5, "PED-00005", "CLI-5000", "Caio", "Curitiba", "PR", 0, 0, "2024-01-10", "40.00", 5, 50, 2),
    (6, "PED-00006", "CLI-7000", "Duda", "Belém", "PA", 2, 1, "2025-01-05", "25.00", 6, 199, 6),
    (7, "PED-TESTE", "CLI-0000", "QA", "N/A", "N/A", -1, -1, "2000-01-01", "0.00", 0, 0, 0),
]

TMS_ROWS = [
    (1, "PED-00002", "Carrier C", "2024-01-12", "30.00"),
    (2, "PED-00001", "Carrier B", "2024-03-09", "18.00"),
    (3, "PED-00003", "Carrier C", "2024-03-15", "22.00"),
    (4, "PED-00004", "Carrier A", "", "10.50"),
    (5, "PED-00006", "Carrier B", "not-a-date", "26.00"),
    (6, "PED-00002", "Carrier C", "2024-01-20", "35.00"),
    (7, "PED-99999", "Carrier A", "2024-05-01", "9.00"),
]

STATES = [("RS", 0, "Sul"), ("PR", 0, "Sul"), ("SC", 0, "Sul"), ("SP", 1, "Sudeste"), ("RJ", 1, "Sudeste"),
          ("MG", 1, "Sudeste"), ("ES", 1, "Sudeste"), ("AM", 2, "Norte"), ("PA", 2, "Norte"), ("RO", 2, "Norte"),
          ("AC", 2, "Norte"), ("RR", 2, "Norte"), ("BA", 3, "Nordeste"), ("CE", 3, "Nordeste"), ("PE", 3, "Nordeste"),
          ("MA", 3, "Nordeste"), ("PI", 3, "Nordeste")]

GOALS = [("lead_time_days", "<=", 5.0, "days"), ("sla_breach_pct", "<", 10.0, "percent"),
         ("late_class_f1", ">=", 0.8, "ratio")]


def write_golden(spark, folder: str) -> str:
    base = dt.datetime(2024, 6, 1, 8, 0, 0)
    oms = [r[:9] + (Decimal(r[9]),) + r[10:] + (base + dt.timedelta(hours=r[0]),) for r in OMS_ROWS]
    tms = [(r[1], r[2], r[3], Decimal(r[4]), base + dt.timedelta(days=r[0])) for r in TMS_ROWS]
    tables = {
        "oms_orders": spark.createDataFrame(oms, schemas.OMS_RAW),
        "tms_deliveries": spark.createDataFrame(tms, schemas.TMS_RAW),
        "state_regions": spark.createDataFrame(STATES, schemas.STATE_REGIONS),
        "kpi_goals": spark.createDataFrame(GOALS, schemas.KPI_GOALS),
    }
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
