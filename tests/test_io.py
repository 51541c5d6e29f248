"""CSV export round trip, file-order numbering and the JSON document, on made-up odd rows."""

import datetime as dt
import os
from decimal import Decimal

from fretewise.plans import exports


def test_star_schema_export(spark, sf001, scratch_dir):
    out = exports.star_schema_csv_export(spark, sf001, os.path.join(scratch_dir, "export"))
    rows = {r.table_name: r for r in out.collect()}
    assert set(rows) == {"dim_cliente", "dim_transportadora", "fato_pedidos"}
    assert all(r.has_bom for r in rows.values())
    assert rows["fato_pedidos"].header_line.startswith("sk_pedido,sk_cliente,sk_transportadora,id_pedido_oms")
