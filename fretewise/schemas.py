"""Declared schemas of the feeds and lookup tables.

Reading under a declared schema (never inference) keeps every run's types
fixed, lets the Parquet reader prune columns, and fails loudly when a feed
changes shape.
"""

from pyspark.sql import types as T

OMS_RAW = T.StructType(
    [
        T.StructField("src_seq", T.LongType()),
        T.StructField("id_pedido_oms", T.StringType()),
        T.StructField("id_cliente", T.StringType()),
        T.StructField("nome_cliente", T.StringType()),
        T.StructField("cidade", T.StringType()),
        T.StructField("estado", T.StringType()),
        T.StructField("regiao_destino", T.IntegerType()),
        T.StructField("id_transportadora", T.IntegerType()),
        T.StructField("dt_compra", T.StringType()),
        T.StructField("vlr_frete_pago", T.DecimalType(12, 2)),
        T.StructField("qtd_itens", T.IntegerType()),
        T.StructField("volume_fila_estoque", T.IntegerType()),
        T.StructField("dia_semana_faturamento", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

TMS_RAW = T.StructType(
    [
        T.StructField("cod_pedido_entrega", T.StringType()),
        T.StructField("razao_social", T.StringType()),
        T.StructField("dt_entrega_efetiva", T.StringType()),
        T.StructField("vlr_custo_frete_real", T.DecimalType(12, 2)),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

STATE_REGIONS = T.StructType(
    [
        T.StructField("estado", T.StringType()),
        T.StructField("regiao_destino", T.IntegerType()),
        T.StructField("regiao_nome", T.StringType()),
    ]
)

KPI_GOALS = T.StructType(
    [
        T.StructField("kpi", T.StringType()),
        T.StructField("comparison", T.StringType()),
        T.StructField("goal", T.DoubleType()),
        T.StructField("unit", T.StringType()),
    ]
)

TABLES = {
    "oms_orders": OMS_RAW,
    "tms_deliveries": TMS_RAW,
    "state_regions": STATE_REGIONS,
    "kpi_goals": KPI_GOALS,
}

# Column order of the published star schema.
DIM_CUSTOMER_COLUMNS = ["sk_cliente", "id_cliente", "nome_cliente", "cidade", "estado", "regiao_destino"]
DIM_CARRIER_COLUMNS = ["sk_transportadora", "id_transportadora", "razao_social"]
FACT_COLUMNS = [
    "sk_pedido",
    "sk_cliente",
    "sk_transportadora",
    "id_pedido_oms",
    "dt_compra",
    "dt_entrega_efetiva",
    "lead_time_dias",
    "vlr_frete_pago",
    "vlr_custo_frete_real",
    "qtd_itens",
    "volume_fila_estoque",
    "dia_semana_faturamento",
    "flg_atraso",
]
FACT_TYPES = ("sk_pedido bigint, sk_cliente bigint, sk_transportadora bigint, id_pedido_oms string, dt_compra date, "
              "dt_entrega_efetiva date, lead_time_dias int, vlr_frete_pago decimal(12,2), vlr_custo_frete_real decimal(12,2), "
              "qtd_itens int, volume_fila_estoque int, dia_semana_faturamento int, flg_atraso int")
DIM_CUSTOMER_TYPES = "sk_cliente bigint, id_cliente string, nome_cliente string, cidade string, estado string, regiao_destino int"
DIM_CARRIER_TYPES = "sk_transportadora bigint, id_transportadora int, razao_social string"
