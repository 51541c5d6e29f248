"""Independent SQL statements of what the jobs compute, for DuckDB.

Each constant is a standalone query over views named like the input tables
(``oms_orders``, ``tms_deliveries``, ``state_regions``, ``kpi_goals``).  The
tests run them in DuckDB and compare with the Spark jobs; they state results
with plain global windows and joins, which is fine for test-sized data.
"""

_TOKENS = "('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', 'NaN', 'nan', 'NULL', 'null', 'None')"
_ISO = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?)?$'"


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END"


def _date(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_ISO}) THEN try_cast(substr({c}, 1, 10) AS DATE) END"


# Common table expressions: ingest, latest report, reconciled orders, star schema, reporting base.
STAR_SCHEMA_CTES = f"""
WITH oms AS (
  SELECT src_seq, {_tok('id_pedido_oms')} AS id_pedido_oms, {_tok('id_cliente')} AS id_cliente,
         {_tok('nome_cliente')} AS nome_cliente, {_tok('cidade')} AS cidade, {_tok('estado')} AS estado,
         regiao_destino, id_transportadora, {_date(_tok('dt_compra'))} AS dt_compra, vlr_frete_pago, qtd_itens,
         volume_fila_estoque, dia_semana_faturamento, ingested_at
  FROM oms_orders
), tms AS (
  SELECT {_tok('cod_pedido_entrega')} AS cod_pedido_entrega, {_tok('razao_social')} AS razao_social,
         {_date('dt_entrega_efetiva')} AS dt_entrega_efetiva, dt_entrega_efetiva AS delivered_text,
         vlr_custo_frete_real, received_at
  FROM tms_deliveries
), tms_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cod_pedido_entrega ORDER BY received_at DESC NULLS LAST,
              razao_social DESC NULLS LAST, delivered_text DESC NULLS LAST, vlr_custo_frete_real DESC NULLS LAST) AS rn,
            count(*) OVER (PARTITION BY cod_pedido_entrega) AS report_count
  FROM tms
), latest AS (
  SELECT cod_pedido_entrega, razao_social, dt_entrega_efetiva, delivered_text, vlr_custo_frete_real, received_at,
         report_count
  FROM tms_ranked WHERE rn = 1
), rec_detail AS (
  SELECT o.src_seq, o.id_pedido_oms, o.id_cliente, o.nome_cliente, o.cidade, o.estado, o.regiao_destino,
         o.id_transportadora, o.dt_compra, o.vlr_frete_pago, o.qtd_itens, o.volume_fila_estoque,
         o.dia_semana_faturamento, l.cod_pedido_entrega, l.razao_social,
         coalesce(l.dt_entrega_efetiva, o.dt_compra + 4) AS dt_entrega_efetiva, l.vlr_custo_frete_real,
         CASE WHEN l.dt_entrega_efetiva IS NULL THEN 1 ELSE 0 END AS imputado,
         date_diff('day', o.dt_compra, coalesce(l.dt_entrega_efetiva, o.dt_compra + 4))::INTEGER AS lead_time_dias,
         l.dt_entrega_efetiva AS report_date, l.delivered_text, o.ingested_at
  FROM oms o LEFT JOIN latest l ON o.id_pedido_oms = l.cod_pedido_entrega
  WHERE o.id_pedido_oms IS DISTINCT FROM 'PED-TESTE'
), rec AS (
  SELECT src_seq, id_pedido_oms, id_cliente, nome_cliente, cidade, estado, regiao_destino, id_transportadora,
         dt_compra, vlr_frete_pago, qtd_itens, volume_fila_estoque, dia_semana_faturamento, cod_pedido_entrega,
         razao_social, dt_entrega_efetiva, vlr_custo_frete_real, imputado, lead_time_dias,
         CASE WHEN lead_time_dias > 5 THEN 1 ELSE 0 END AS flg_atraso
  FROM rec_detail
), cust AS (
  SELECT row_number() OVER (ORDER BY src_seq) AS sk_cliente, id_cliente, nome_cliente, cidade, estado, regiao_destino
  FROM (SELECT *, row_number() OVER (PARTITION BY id_cliente ORDER BY src_seq) AS rn FROM rec) WHERE rn = 1
), carr AS (
  SELECT row_number() OVER (ORDER BY id_transportadora) AS sk_transportadora, id_transportadora, razao_social
  FROM (SELECT *, row_number() OVER (PARTITION BY id_transportadora ORDER BY src_seq) AS rn FROM rec) WHERE rn = 1
), fact AS (
  SELECT row_number() OVER (ORDER BY r.src_seq) AS sk_pedido, c.sk_cliente, t.sk_transportadora, r.id_pedido_oms,
         r.dt_compra, r.dt_entrega_efetiva, r.lead_time_dias, r.vlr_frete_pago, r.vlr_custo_frete_real, r.qtd_itens,
         r.volume_fila_estoque, r.dia_semana_faturamento, r.flg_atraso, r.src_seq
  FROM rec r
  LEFT JOIN cust c ON r.id_cliente IS NOT DISTINCT FROM c.id_cliente
  LEFT JOIN carr t ON r.id_transportadora = t.id_transportadora
), region_names AS (
  SELECT DISTINCT regiao_destino, regiao_nome FROM state_regions
), base AS (
  SELECT f.sk_pedido, f.sk_cliente, f.sk_transportadora, f.id_pedido_oms, f.dt_compra, f.dt_entrega_efetiva,
         f.lead_time_dias, f.vlr_frete_pago, f.vlr_custo_frete_real, f.qtd_itens, f.volume_fila_estoque,
         f.dia_semana_faturamento, f.flg_atraso, c.regiao_destino, n.regiao_nome, t.razao_social, strftime(f.dt_compra, '%b') AS mes
  FROM fact f
  LEFT JOIN cust c ON f.sk_cliente = c.sk_cliente
  LEFT JOIN region_names n ON c.regiao_destino = n.regiao_destino
  LEFT JOIN carr t ON f.sk_transportadora = t.sk_transportadora
)
"""

FEED_INGEST_OMS_SQL = STAR_SCHEMA_CTES + "SELECT * FROM oms"
FEED_INGEST_TMS_SQL = STAR_SCHEMA_CTES + "SELECT * FROM tms"
TMS_LATEST_REPORT_PER_ORDER_SQL = STAR_SCHEMA_CTES + "SELECT * FROM latest"
RECONCILED_ORDERS_SQL = STAR_SCHEMA_CTES + "SELECT * FROM rec"
CUSTOMER_DIMENSION_SQL = STAR_SCHEMA_CTES + "SELECT * FROM cust"
CARRIER_DIMENSION_SQL = STAR_SCHEMA_CTES + "SELECT * FROM carr"
STAR_SCHEMA_FACT_SQL = STAR_SCHEMA_CTES + "SELECT * EXCLUDE (src_seq) FROM fact"
REPORTING_BASE_SQL = STAR_SCHEMA_CTES + "SELECT * FROM base"

OMS_WITHOUT_TEST_RECORDS_SQL = """
SELECT src_seq, id_pedido_oms, id_cliente, regiao_destino, id_transportadora, dt_compra
FROM oms_orders WHERE id_pedido_oms IS DISTINCT FROM 'PED-TESTE'
"""

_GAP = "CASE WHEN vlr_custo_frete_real IS NOT NULL AND vlr_frete_pago IS NOT NULL THEN vlr_custo_frete_real - vlr_frete_pago END"

HEADLINE_KPIS_SQL = STAR_SCHEMA_CTES + f"""
SELECT count(*) AS orders, round_even(avg(lead_time_dias), 1) AS lead_time,
       round_even(100.0 * avg(flg_atraso), 1) AS breach_pct,
       round_even(sum({_GAP}) / count({_GAP}), 2)::DOUBLE AS cost_per_order,
       count({_GAP}) AS cost_orders, round_even(avg(volume_fila_estoque), 0)::BIGINT AS avg_queue
FROM fact
"""

DELIVERY_STATUS_COUNTS_SQL = STAR_SCHEMA_CTES + """
SELECT 1 AS position, 'No prazo' AS label, count(*) FILTER (WHERE flg_atraso = 0) AS value, 'good' AS color FROM fact
UNION ALL
SELECT 2, 'Em atraso', count(*) FILTER (WHERE flg_atraso = 1), 'bad' FROM fact
"""

LATE_ORDERS_BY_CARRIER_SQL = STAR_SCHEMA_CTES + """
SELECT row_number() OVER (ORDER BY count(*) DESC, razao_social)::INTEGER AS position, razao_social AS label,
       count(*) AS value
FROM base WHERE flg_atraso = 1 AND razao_social IS NOT NULL GROUP BY razao_social
"""

MONTHLY_BREACH_RATE_SQL = STAR_SCHEMA_CTES + """
SELECT row_number() OVER (ORDER BY min(sk_pedido))::INTEGER AS position, mes AS label,
       round_even(100.0 * avg(flg_atraso), 1) AS value
FROM base WHERE mes IS NOT NULL GROUP BY mes
"""

MONTHLY_BREACH_RATE_BY_YEAR_SQL = STAR_SCHEMA_CTES + """
SELECT year(dt_compra)::INTEGER AS year, month(dt_compra)::INTEGER AS month, strftime(min(dt_compra), '%b') AS label,
       count(*) AS orders, count(*) FILTER (WHERE flg_atraso = 1) AS late,
       round_even(100.0 * avg(flg_atraso), 1) AS value
FROM fact WHERE dt_compra IS NOT NULL GROUP BY 1, 2
"""

LEAD_TIME_MATRIX_SQL = STAR_SCHEMA_CTES + """
SELECT row_number() OVER (ORDER BY razao_social)::INTEGER AS position, razao_social,
       avg(lead_time_dias) FILTER (WHERE regiao_nome = 'Sul') AS Sul,
       avg(lead_time_dias) FILTER (WHERE regiao_nome = 'Sudeste') AS Sudeste,
       avg(lead_time_dias) FILTER (WHERE regiao_nome = 'Norte') AS Norte,
       avg(lead_time_dias) FILTER (WHERE regiao_nome = 'Nordeste') AS Nordeste
FROM base WHERE razao_social IS NOT NULL GROUP BY razao_social
"""

LEAD_TIME_MATRIX_DENSE_SQL = f"""
SELECT position, razao_social, coalesce(round_even(Sul, 1), 0) AS Sul, coalesce(round_even(Sudeste, 1), 0) AS Sudeste,
       coalesce(round_even(Norte, 1), 0) AS Norte, coalesce(round_even(Nordeste, 1), 0) AS Nordeste
FROM ({LEAD_TIME_MATRIX_SQL})
"""

CARRIER_REGION_BREACH_HOTSPOTS_SQL = STAR_SCHEMA_CTES + """
SELECT razao_social, regiao_nome, avg(lead_time_dias) AS mean_lead_time, count(*) AS orders,
       count(*) FILTER (WHERE flg_atraso = 1) AS late
FROM base WHERE razao_social IS NOT NULL AND regiao_nome IS NOT NULL
GROUP BY 1, 2 HAVING avg(lead_time_dias) > 5
"""

DAILY_QUEUE_BY_CARRIER_SQL = STAR_SCHEMA_CTES + """
SELECT dt_compra, razao_social, count(*) AS orders, avg(volume_fila_estoque) AS avg_queue
FROM base WHERE dt_compra IS NOT NULL AND razao_social IS NOT NULL GROUP BY 1, 2
"""

FREIGHT_GAP_BY_CARRIER_SQL = STAR_SCHEMA_CTES + f"""
SELECT razao_social, count(*) AS orders, count({_GAP}) AS cost_orders, sum({_GAP})::DECIMAL(22,2) AS total_gap,
       round_even(sum({_GAP}) / nullif(count({_GAP}), 0), 2)::DOUBLE AS cost_per_order
FROM base WHERE razao_social IS NOT NULL GROUP BY razao_social
"""

KPI_SLICES_CARRIER_REGION_SQL = STAR_SCHEMA_CTES + f"""
SELECT CASE WHEN grouping(razao_social) = 1 THEN 'ALL' ELSE razao_social END AS carrier,
       CASE WHEN grouping(regiao_nome) = 1 THEN 'ALL' ELSE regiao_nome END AS region,
       count(*) AS orders, round_even(avg(lead_time_dias), 1) AS lead_time,
       round_even(100.0 * avg(flg_atraso), 1) AS breach_pct,
       round_even(sum({_GAP}) / nullif(count({_GAP}), 0), 2)::DOUBLE AS cost_per_order,
       round_even(avg(volume_fila_estoque), 0)::BIGINT AS avg_queue
FROM base GROUP BY CUBE (razao_social, regiao_nome)
"""

KPI_TARGET_CHECK_SQL = STAR_SCHEMA_CTES + """
, v AS (
  SELECT 'lead_time_days' AS kpi, (SELECT avg(lead_time_dias) FROM fact)::DOUBLE AS value
  UNION ALL SELECT 'sla_breach_pct', (SELECT 100.0 * avg(flg_atraso) FROM fact)::DOUBLE
  UNION ALL SELECT 'late_class_f1', NULL::DOUBLE
)
SELECT g.kpi, v.value, g.comparison, g.goal,
       CASE WHEN v.value IS NULL THEN NULL WHEN g.comparison = '<=' THEN v.value <= g.goal
            WHEN g.comparison = '<' THEN v.value < g.goal WHEN g.comparison = '>=' THEN v.value >= g.goal END AS met
FROM kpi_goals g LEFT JOIN v ON g.kpi = v.kpi
"""

CARRIER_SCORECARD_SQL = STAR_SCHEMA_CTES + f"""
SELECT id_transportadora, count(*) AS orders, count(*) FILTER (WHERE flg_atraso = 1) AS late,
       100.0 * count(*) FILTER (WHERE flg_atraso = 1) / count(*) AS breach_pct, avg(lead_time_dias) AS mean_lead_time,
       count(*) FILTER (WHERE imputado = 1) AS imputed, avg({_GAP})::DOUBLE AS mean_gap,
       avg(volume_fila_estoque) AS avg_queue
FROM rec GROUP BY id_transportadora
"""

WEEKDAY_BREACH_PROFILE_SQL = STAR_SCHEMA_CTES + """
SELECT dia_semana_faturamento, id_transportadora, count(*) AS orders, count(*) FILTER (WHERE flg_atraso = 1) AS late,
       100.0 * count(*) FILTER (WHERE flg_atraso = 1) / count(*) AS breach_pct, avg(lead_time_dias) AS mean_lead_time
FROM rec GROUP BY 1, 2
"""

QUEUE_BAND_BREACH_RATE_SQL = STAR_SCHEMA_CTES + """
SELECT (floor(volume_fila_estoque / 100) * 100)::INTEGER AS band, count(*) AS orders,
       count(*) FILTER (WHERE flg_atraso = 1) AS late,
       100.0 * count(*) FILTER (WHERE flg_atraso = 1) / count(*) AS breach_pct, avg(lead_time_dias) AS mean_lead_time
FROM rec GROUP BY 1
"""

IMPUTATION_IMPACT_SQL = STAR_SCHEMA_CTES + """
SELECT 'all' AS scope, count(*) AS orders, count(*) FILTER (WHERE imputado = 1) AS imputed,
       avg(lead_time_dias) AS mean_lead_time, 100.0 * avg(flg_atraso) AS breach_pct FROM rec
UNION ALL
SELECT 'reported', count(*), count(*) FILTER (WHERE imputado = 1), avg(lead_time_dias), 100.0 * avg(flg_atraso)
FROM rec WHERE imputado = 0
"""

ORDER_DELIVERY_METRICS_SQL = STAR_SCHEMA_CTES + """
SELECT src_seq, id_pedido_oms, lead_time_dias, flg_atraso, (isodow(dt_compra) - 1)::INTEGER AS weekday,
       strftime(dt_compra, '%b') AS mes, (vlr_custo_frete_real - vlr_frete_pago)::DECIMAL(13,2) AS freight_gap
FROM rec
"""

LATE_ORDER_LIST_SQL = STAR_SCHEMA_CTES + """
SELECT sk_pedido, id_pedido_oms, razao_social, regiao_nome, dt_compra, dt_entrega_efetiva, lead_time_dias
FROM base WHERE flg_atraso = 1
"""

LATE_CLASS_DISTRIBUTION_SQL = STAR_SCHEMA_CTES + """
SELECT row_number() OVER (ORDER BY count(*) DESC, flg_atraso)::INTEGER AS position, flg_atraso,
       CASE flg_atraso WHEN 0 THEN 'No prazo' WHEN 1 THEN 'Em atraso' END AS label_name, count(*) AS count,
       count(*) / sum(count(*)) OVER () AS share
FROM fact GROUP BY flg_atraso
"""

CUSTOMER_REGION_MISMATCH_SQL = STAR_SCHEMA_CTES + """
SELECT r.src_seq, r.id_pedido_oms, r.id_cliente, r.regiao_destino AS order_region, c.regiao_destino AS reported_region,
       r.flg_atraso
FROM rec r JOIN cust c ON r.id_cliente IS NOT DISTINCT FROM c.id_cliente
WHERE r.regiao_destino <> c.regiao_destino
"""

ETL_AUDIT_SQL = STAR_SCHEMA_CTES + """
, sales AS (SELECT id_pedido_oms FROM oms_orders WHERE id_pedido_oms IS DISTINCT FROM 'PED-TESTE')
SELECT * FROM (VALUES
  ('oms_rows', (SELECT count(*) FROM oms_orders)),
  ('test_rows', (SELECT count(*) FROM oms_orders WHERE id_pedido_oms = 'PED-TESTE')),
  ('tms_rows', (SELECT count(*) FROM tms_deliveries)),
  ('tms_removed', (SELECT count(*) FROM tms_deliveries) - (SELECT count(*) FROM latest)),
  ('null_dates_before_join', (SELECT count(*) FROM latest WHERE dt_entrega_efetiva IS NULL)),
  ('null_dates_after_join', (SELECT count(*) FROM rec WHERE imputado = 1)),
  ('null_dates_after_imputation', (SELECT count(*) FROM rec WHERE dt_entrega_efetiva IS NULL)),
  ('orphan_reports', (SELECT count(DISTINCT cod_pedido_entrega) FROM latest
                      WHERE cod_pedido_entrega NOT IN (SELECT id_pedido_oms FROM sales WHERE id_pedido_oms IS NOT NULL))),
  ('unmatched_orders', (SELECT count(*) FROM rec WHERE cod_pedido_entrega IS NULL)),
  ('customers', (SELECT count(*) FROM cust)),
  ('carriers', (SELECT count(*) FROM carr)),
  ('facts', (SELECT count(*) FROM rec)),
  ('on_time', (SELECT count(*) FROM rec WHERE flg_atraso = 0)),
  ('late', (SELECT count(*) FROM rec WHERE flg_atraso = 1))
) AS t(metric, value)
"""

FEED_QUALITY_CHECKS_SQL = STAR_SCHEMA_CTES + """
, sales AS (SELECT DISTINCT id_pedido_oms FROM oms_orders WHERE id_pedido_oms IS DISTINCT FROM 'PED-TESTE'),
n AS (SELECT (SELECT count(*) FROM oms_orders) AS o, (SELECT count(*) FROM tms_deliveries) AS t)
SELECT feed, check_name, failing_rows, CASE feed WHEN 'oms' THEN (SELECT o FROM n) ELSE (SELECT t FROM n) END AS rows_checked
FROM (VALUES
  ('oms', 'test_record', (SELECT count(*) FROM oms_orders WHERE id_pedido_oms = 'PED-TESTE')),
  ('oms', 'repeated_order', (SELECT count(*) FROM oms_orders WHERE id_pedido_oms IS DISTINCT FROM 'PED-TESTE')
                           - (SELECT count(DISTINCT coalesce(id_pedido_oms, '<null>')) FROM oms_orders
                              WHERE id_pedido_oms IS DISTINCT FROM 'PED-TESTE')),
  ('oms', 'bad_date', (SELECT count(*) FROM oms_orders r JOIN oms o USING (src_seq)
                       WHERE o.dt_compra IS NULL AND r.dt_compra IS NOT NULL)),
  ('oms', 'missing_date', (SELECT count(*) FROM oms_orders WHERE dt_compra IS NULL)),
  ('tms', 'exact_copy', (SELECT count(*) FROM tms_deliveries) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tms_deliveries))),
  ('tms', 'superseded', (SELECT count(*) FROM tms_deliveries)
                        - (SELECT count(*) FROM (SELECT DISTINCT cod_pedido_entrega FROM tms_deliveries))),
  ('tms', 'bad_date', (SELECT count(*) FROM tms WHERE dt_entrega_efetiva IS NULL AND delivered_text IS NOT NULL)),
  ('tms', 'missing_date', (SELECT count(*) FROM tms_deliveries WHERE dt_entrega_efetiva IS NULL)),
  ('tms', 'orphan', (SELECT count(*) FROM tms_deliveries t WHERE NOT EXISTS
                      (SELECT 1 FROM sales s WHERE s.id_pedido_oms = t.cod_pedido_entrega)))
) AS v(feed, check_name, failing_rows)
"""

STATE_REGION_CHECK_SQL = """
SELECT o.src_seq, o.estado, upper(regexp_replace(o.estado, '^\\s+|\\s+$', '', 'g')) AS state_key, o.regiao_destino,
       s.regiao_destino AS mapped_region,
       CASE WHEN s.regiao_destino IS NULL THEN 'unmapped' WHEN s.regiao_destino <> o.regiao_destino THEN 'mismatch'
            ELSE 'ok' END AS status
FROM oms_orders o LEFT JOIN state_regions s ON upper(regexp_replace(o.estado, '^\\s+|\\s+$', '', 'g')) = s.estado
WHERE o.id_pedido_oms IS DISTINCT FROM 'PED-TESTE'
"""

ORDER_KEY_FORMAT_CHECK_SQL = """
WITH k AS (
  SELECT order_key, bool_or(o) AS in_oms, bool_or(t) AS in_tms FROM (
    SELECT id_pedido_oms AS order_key, true AS o, false AS t FROM oms_orders
    UNION ALL SELECT cod_pedido_entrega, false, true FROM tms_deliveries) WHERE order_key IS NOT NULL GROUP BY 1
), n AS (
  SELECT *, CASE WHEN regexp_matches(order_key, '^PED-[0-9]+$') THEN try_cast(substr(order_key, 5) AS BIGINT) END
            AS order_number FROM k
)
SELECT order_key, order_number, CASE WHEN order_number IS NOT NULL THEN 'PED-' || lpad(order_number::VARCHAR, greatest(5, length(order_number::VARCHAR))::INTEGER, '0') END AS canonical,
       coalesce(order_key = CASE WHEN order_number IS NOT NULL THEN 'PED-' || lpad(order_number::VARCHAR, greatest(5, length(order_number::VARCHAR))::INTEGER, '0') END, false) AS is_canonical,
       in_oms, in_tms
FROM n
"""

ORPHAN_DELIVERY_REPORTS_SQL = """
SELECT cod_pedido_entrega, count(*) AS reports, min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT razao_social) AS carriers
FROM tms_deliveries t
WHERE cod_pedido_entrega IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM oms_orders o WHERE o.id_pedido_oms IS DISTINCT FROM 'PED-TESTE' AND o.id_pedido_oms = t.cod_pedido_entrega)
GROUP BY cod_pedido_entrega
"""

CONFLICTING_DELIVERY_REPORTS_SQL = STAR_SCHEMA_CTES + """
SELECT g.cod_pedido_entrega, g.dates, g.costs, l.dt_entrega_efetiva AS kept_date, l.vlr_custo_frete_real AS kept_cost
FROM (SELECT cod_pedido_entrega, count(DISTINCT dt_entrega_efetiva) AS dates, count(DISTINCT vlr_custo_frete_real) AS costs
      FROM tms GROUP BY 1) g
LEFT JOIN latest l ON g.cod_pedido_entrega IS NOT DISTINCT FROM l.cod_pedido_entrega
WHERE g.dates >= 2 OR g.costs >= 2
"""

REPEATED_ORDER_ROWS_SQL = """
SELECT id_pedido_oms, count(*) AS copies, min(src_seq) AS first_seq, max(src_seq) AS last_seq,
       count(DISTINCT (id_cliente, nome_cliente, cidade, estado, regiao_destino, id_transportadora, dt_compra,
                       vlr_frete_pago, qtd_itens, volume_fila_estoque, dia_semana_faturamento)) = 1 AS identical
FROM oms_orders WHERE id_pedido_oms IS DISTINCT FROM 'PED-TESTE'
GROUP BY id_pedido_oms HAVING count(*) > 1
"""

CARRIER_NAME_VARIANTS_SQL = """
WITH n AS (
  SELECT razao_social, count(*) AS reports,
         lower(regexp_replace(regexp_replace(razao_social, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS normalized
  FROM tms_deliveries WHERE razao_social IS NOT NULL GROUP BY razao_social
)
SELECT razao_social, normalized, reports, count(*) OVER (PARTITION BY normalized) AS variants FROM n
"""

REPORT_ARRIVAL_LATENCY_SQL = STAR_SCHEMA_CTES + """
SELECT razao_social, count(*) AS reports, avg(lat) AS mean_latency, count(*) FILTER (WHERE lat > 7) AS over_7_days,
       max(lat)::INTEGER AS max_latency
FROM (SELECT razao_social, date_diff('day', dt_entrega_efetiva, received_at::DATE) AS lat FROM tms
      WHERE dt_entrega_efetiva IS NOT NULL AND razao_social IS NOT NULL)
GROUP BY razao_social
"""

ORDERS_MISSING_DELIVERY_DATE_SQL = STAR_SCHEMA_CTES + f"""
SELECT src_seq, id_pedido_oms,
       CASE WHEN cod_pedido_entrega IS NULL THEN 'no_report'
            WHEN delivered_text IS NULL OR delivered_text IN {_TOKENS} THEN 'blank_date' ELSE 'unreadable_date' END AS reason,
       delivered_text, dt_compra, dt_entrega_efetiva AS imputed_date
FROM rec_detail r WHERE imputado = 1
"""

CUSTOMER_ADDRESS_HISTORY_SQL = """
WITH o AS (
  SELECT id_cliente, src_seq, cidade, estado, regiao_destino,
         lag(struct_pack(cidade, estado, regiao_destino)) OVER (PARTITION BY id_cliente ORDER BY src_seq) AS prev,
         row_number() OVER (PARTITION BY id_cliente ORDER BY src_seq) AS rn
  FROM oms_orders WHERE id_pedido_oms IS DISTINCT FROM 'PED-TESTE'
), s AS (
  SELECT *, CASE WHEN rn = 1 OR prev IS DISTINCT FROM struct_pack(cidade, estado, regiao_destino) THEN 1 ELSE 0 END AS st
  FROM o
), v AS (
  SELECT *, sum(st) OVER (PARTITION BY id_cliente ORDER BY src_seq ROWS UNBOUNDED PRECEDING)::INTEGER AS version FROM s
)
SELECT id_cliente, version, first(cidade) AS cidade, first(estado) AS estado, first(regiao_destino) AS regiao_destino,
       min(src_seq) AS first_seq, max(src_seq) AS last_seq, count(*) AS orders,
       version = max(version) OVER (PARTITION BY id_cliente) AS is_current
FROM v GROUP BY id_cliente, version
"""

SEEDED_ORDER_SHUFFLE_SQL = """
SELECT row_number() OVER (ORDER BY md5('42:' || src_seq::VARCHAR), src_seq) AS position, src_seq, id_pedido_oms,
       md5('42:' || src_seq::VARCHAR) AS shuffle_key
FROM oms_orders
"""

INJECT_NULL_PURCHASE_DATES_SQL = """
WITH h AS (SELECT src_seq, dt_compra, row_number() OVER (ORDER BY md5('42:' || src_seq::VARCHAR), src_seq) AS r FROM oms_orders)
SELECT src_seq, CASE WHEN r <= 2 THEN NULL ELSE dt_compra END AS dt_compra, r <= 2 AS hit FROM h
"""

ORDER_STATE_UPSERT_SQL = STAR_SCHEMA_CTES + """
, s AS (
  SELECT * FROM oms WHERE id_pedido_oms IS DISTINCT FROM 'PED-TESTE' AND id_pedido_oms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_pedido_oms ORDER BY src_seq DESC) = 1
)
SELECT s.id_pedido_oms, s.src_seq, s.id_cliente, s.id_transportadora, s.regiao_destino, s.dt_compra, s.vlr_frete_pago,
       l.razao_social, coalesce(l.dt_entrega_efetiva, s.dt_compra + 4) AS dt_entrega_efetiva, l.vlr_custo_frete_real,
       CASE WHEN l.dt_entrega_efetiva IS NULL THEN 1 ELSE 0 END AS imputado,
       date_diff('day', s.dt_compra, coalesce(l.dt_entrega_efetiva, s.dt_compra + 4))::INTEGER AS lead_time_dias,
       CASE WHEN date_diff('day', s.dt_compra, coalesce(l.dt_entrega_efetiva, s.dt_compra + 4)) > 5 THEN 1 ELSE 0 END
         AS flg_atraso
FROM s LEFT JOIN latest l ON s.id_pedido_oms = l.cod_pedido_entrega
"""

DELAY_FEATURE_VECTORS_SQL = STAR_SCHEMA_CTES + """
SELECT sk_pedido, [sk_transportadora::DOUBLE, dia_semana_faturamento::DOUBLE, volume_fila_estoque::DOUBLE] AS features,
       flg_atraso::DOUBLE AS label
FROM fact
"""

_SPLIT_CTES = STAR_SCHEMA_CTES + """
, c AS (SELECT flg_atraso, count(*) AS n FROM fact GROUP BY 1),
q0 AS (SELECT flg_atraso, n, floor(0.3 * n)::BIGINT AS base, 0.3 * n - floor(0.3 * n) AS rem FROM c),
spare AS (SELECT ceil(0.3 * (SELECT sum(n) FROM c))::BIGINT - (SELECT sum(base) FROM q0) AS k),
q AS (SELECT flg_atraso, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, flg_atraso) <= (SELECT k FROM spare)
                                     THEN 1 ELSE 0 END AS quota FROM q0),
r AS (SELECT sk_pedido, flg_atraso,
             row_number() OVER (PARTITION BY flg_atraso ORDER BY md5('42:' || coalesce(id_pedido_oms, '')), sk_pedido) AS rk
      FROM fact),
split AS (SELECT r.sk_pedido, r.flg_atraso, CASE WHEN r.rk <= q.quota THEN 'test' ELSE 'train' END AS split
          FROM r JOIN q USING (flg_atraso))
"""

STRATIFIED_TRAIN_TEST_SPLIT_SQL = _SPLIT_CTES + "SELECT * FROM split"

SPLIT_SUMMARY_SQL = _SPLIT_CTES + """
SELECT s.split, count(f.sk_pedido) AS rows, count(f.sk_pedido) / (SELECT count(*) FROM split) AS share,
       avg(f.flg_atraso)::DOUBLE AS late_rate
FROM (VALUES ('train'), ('test')) AS s(split) LEFT JOIN split f ON f.split = s.split
GROUP BY s.split
"""

STREAM_REPORT_COUNTS_HOURLY_SQL = """
SELECT date_trunc('hour', received_at) AS window_start, date_trunc('hour', received_at) + INTERVAL 1 HOUR AS window_end,
       razao_social, count(*) AS reports, count(DISTINCT cod_pedido_entrega) AS orders
FROM tms_deliveries GROUP BY 1, 2, 3
"""

STREAM_LATE_REPORT_QUARANTINE_SQL = STAR_SCHEMA_CTES + """
SELECT cod_pedido_entrega, razao_social, dt_entrega_efetiva, received_at,
       floor(epoch(received_at - dt_entrega_efetiva::TIMESTAMP) / 86400)::INTEGER AS delay_days
FROM tms
WHERE dt_entrega_efetiva IS NOT NULL AND received_at > dt_entrega_efetiva::TIMESTAMP + INTERVAL 14 DAY
"""

STREAM_DAILY_BREACH_RATE_SQL = STAR_SCHEMA_CTES + """
SELECT dt_compra, count(*) AS delivered, count(*) FILTER (WHERE flg_atraso = 1) AS late,
       100.0 * count(*) FILTER (WHERE flg_atraso = 1) / count(*) AS breach_pct
FROM rec WHERE dt_compra IS NOT NULL AND imputado = 0 GROUP BY dt_compra
"""

STREAM_UNREPORTED_ORDERS_SQL = """
SELECT o.src_seq, o.id_pedido_oms, o.id_transportadora, o.ingested_at, o.ingested_at + INTERVAL 20 DAY AS due_at
FROM oms_orders o
WHERE o.id_pedido_oms IS DISTINCT FROM 'PED-TESTE' AND NOT EXISTS (
  SELECT 1 FROM tms_deliveries t
  WHERE t.cod_pedido_entrega = o.id_pedido_oms AND t.received_at <= o.ingested_at + INTERVAL 20 DAY)
"""

CARRIER_SCORECARD_BY_NAME_SQL = STAR_SCHEMA_CTES + f"""
SELECT lower(regexp_replace(regexp_replace(razao_social, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS carrier_name,
       count(DISTINCT razao_social) AS name_variants, count(*) AS orders,
       count(*) FILTER (WHERE flg_atraso = 1) AS late,
       100.0 * count(*) FILTER (WHERE flg_atraso = 1) / count(*) AS breach_pct, avg(lead_time_dias) AS mean_lead_time,
       count(*) FILTER (WHERE imputado = 1) AS imputed, avg({_GAP})::DOUBLE AS mean_gap,
       avg(volume_fila_estoque) AS avg_queue
FROM rec GROUP BY 1
"""

CARRIER_SLA_TREND_WEEKLY_SQL = STAR_SCHEMA_CTES + """
SELECT id_transportadora, date_trunc('week', dt_compra)::DATE AS week_start, count(*) AS orders,
       count(*) FILTER (WHERE flg_atraso = 1) AS late,
       100.0 * count(*) FILTER (WHERE flg_atraso = 1) / count(*) AS breach_pct, avg(lead_time_dias) AS mean_lead_time
FROM rec WHERE dt_compra IS NOT NULL GROUP BY 1, 2
"""

REGION_ROUTE_MATRIX_SQL = STAR_SCHEMA_CTES + """
SELECT id_transportadora, regiao_destino, count(*) AS orders, count(*) FILTER (WHERE flg_atraso = 1) AS late,
       100.0 * count(*) FILTER (WHERE flg_atraso = 1) / count(*) AS breach_pct, avg(lead_time_dias) AS mean_lead_time
FROM rec GROUP BY 1, 2
"""

CARRIER_COST_TREND_MONTHLY_SQL = STAR_SCHEMA_CTES + f"""
, groups AS (
  SELECT id_transportadora, year(dt_compra)::INTEGER AS year, month(dt_compra)::INTEGER AS month, count(*) AS orders,
         count({_GAP}) AS cost_orders, sum({_GAP})::DECIMAL(22,2) AS total_gap
  FROM rec WHERE dt_compra IS NOT NULL GROUP BY ALL
)
SELECT g.id_transportadora, year, month, razao_social, orders, cost_orders, total_gap,
       CASE WHEN cost_orders > 0 THEN round_even(total_gap / cost_orders, 2)::DOUBLE END AS cost_per_order
FROM groups g LEFT JOIN carr c ON g.id_transportadora = c.id_transportadora
"""

LATE_REPORT_SHARE_BY_DAY_SQL = STAR_SCHEMA_CTES + """
SELECT received_at::DATE AS received_on, razao_social, count(*) AS reports,
       count(*) FILTER (WHERE received_at > dt_entrega_efetiva::TIMESTAMP + INTERVAL 7 DAY) AS late, late / reports AS late_share
FROM tms GROUP BY 1, 2
"""

MONTHLY_BREACH_RESTATEMENT_SQL = STAR_SCHEMA_CTES + """
, months AS (
  SELECT src_seq, id_pedido_oms, dt_compra, flg_atraso, date_trunc('month', dt_compra) + INTERVAL 1 MONTH AS closed
  FROM rec WHERE dt_compra IS NOT NULL
), as_known AS (
  SELECT m.src_seq, t.dt_entrega_efetiva, row_number() OVER (PARTITION BY m.src_seq ORDER BY t.received_at DESC NULLS LAST,
           t.razao_social DESC NULLS LAST, t.delivered_text DESC NULLS LAST, t.vlr_custo_frete_real DESC NULLS LAST) AS rn
  FROM months m JOIN tms t ON m.id_pedido_oms = t.cod_pedido_entrega AND t.received_at < m.closed
), flags AS (
  SELECT m.*, o.ingested_at < m.closed AS known,
         CASE WHEN date_diff('day', m.dt_compra, k.dt_entrega_efetiva) > 5 THEN 1 ELSE 0 END AS first_flag
  FROM months m JOIN oms o USING (src_seq) LEFT JOIN as_known k ON m.src_seq = k.src_seq AND k.rn = 1
)
SELECT year(dt_compra)::INTEGER AS year, month(dt_compra)::INTEGER AS month, count(*) FILTER (WHERE known) AS orders_first,
       count(*) FILTER (WHERE known AND first_flag = 1) AS late_first,
       CASE WHEN orders_first > 0 THEN 100.0 * late_first / orders_first END AS breach_first, count(*) AS orders_final,
       count(*) FILTER (WHERE flg_atraso = 1) AS late_final, 100.0 * late_final / orders_final AS breach_final,
       count(*) FILTER (WHERE known AND first_flag != flg_atraso) AS restated
FROM flags GROUP BY 1, 2
"""

CUSTOMER_LATE_STREAKS_SQL = f"""
WITH orders AS ({ORDER_STATE_UPSERT_SQL}), placed AS (
  SELECT *, row_number() OVER (PARTITION BY id_cliente ORDER BY dt_compra, src_seq) AS place
  FROM orders WHERE id_cliente IS NOT NULL AND dt_compra IS NOT NULL
), islands AS (
  SELECT *, place - row_number() OVER (PARTITION BY id_cliente, flg_atraso ORDER BY place) AS island,
         max(place) OVER (PARTITION BY id_cliente) AS final
  FROM placed
), runs AS (
  SELECT id_cliente, count(*) AS length, max(place) = any_value(final) AS current
  FROM islands WHERE flg_atraso = 1 GROUP BY id_cliente, island
), longest AS (
  SELECT id_cliente, max(length) AS longest_run, coalesce(sum(length) FILTER (WHERE current), 0)::BIGINT AS current_run
  FROM runs GROUP BY id_cliente
)
SELECT id_cliente, count(*) AS orders, count(*) FILTER (WHERE flg_atraso = 1) AS late, any_value(longest_run) AS longest_run,
       any_value(current_run) AS current_run, max(dt_compra) FILTER (WHERE flg_atraso = 1) AS last_late,
       (sum(lead_time_dias - 5) FILTER (WHERE flg_atraso = 1))::BIGINT AS days_over
FROM placed JOIN longest USING (id_cliente) GROUP BY id_cliente
"""

LEAD_TIME_DRIVERS_SQL = STAR_SCHEMA_CTES + """
, delivered AS (SELECT * FROM rec WHERE imputado = 0 AND lead_time_dias IS NOT NULL), valued AS (
  SELECT 'queue' AS factor, volume_fila_estoque::VARCHAR AS own, lead_time_dias AS days FROM delivered
  UNION ALL SELECT 'weekday', dia_semana_faturamento::VARCHAR, lead_time_dias FROM delivered
  UNION ALL SELECT 'carrier', id_transportadora::VARCHAR, lead_time_dias FROM delivered
  UNION ALL SELECT 'region', regiao_destino::VARCHAR, lead_time_dias FROM delivered
  UNION ALL SELECT 'route', id_transportadora || '/' || regiao_destino, lead_time_dias FROM delivered
), means AS (
  SELECT *, avg(days) OVER (PARTITION BY factor, own) AS own_mean, avg(days) OVER (PARTITION BY factor) AS mean FROM valued
), found AS (
  SELECT factor, count(DISTINCT own) AS groups, sum((own_mean - mean) ** 2) / nullif(sum((days - mean) ** 2), 0) AS explained,
         min(own_mean) AS lowest_mean, max(own_mean) AS highest_mean
  FROM means GROUP BY factor
)
SELECT factor, coalesce(groups, 0) AS groups, explained, lowest_mean, highest_mean
FROM (SELECT unnest(['queue', 'weekday', 'carrier', 'region', 'route']) AS factor) LEFT JOIN found USING (factor)
"""

ROUTE_ACTION_PLAN_SQL = STAR_SCHEMA_CTES + """
, timed AS (SELECT * FROM rec WHERE lead_time_dias IS NOT NULL), routes AS (
  SELECT id_transportadora, regiao_destino, count(*) AS orders, count(*) FILTER (WHERE flg_atraso = 1) AS late,
         avg(lead_time_dias) AS mean_lead_time, avg(vlr_custo_frete_real) AS mean_cost, late / orders AS share
  FROM timed GROUP BY 1, 2
), limits AS (
  SELECT id_transportadora, regiao_destino, min(d)::INTEGER AS keepable_days
  FROM (SELECT id_transportadora, regiao_destino, d FROM timed, range(0, 400) days(d)
        GROUP BY ALL HAVING 10 * count(*) FILTER (WHERE lead_time_dias > d) < count(*))
  GROUP BY 1, 2
), pairs AS (
  SELECT r.*, a.id_transportadora AS alt_carrier, a.orders AS alt_orders, r.late - r.orders * a.share AS late_avoided,
         r.orders * (a.mean_cost - r.mean_cost) AS extra_cost,
         row_number() OVER (PARTITION BY r.id_transportadora, r.regiao_destino ORDER BY a.share, a.mean_lead_time, a.id_transportadora) AS place
  FROM routes r LEFT JOIN routes a
    ON r.regiao_destino = a.regiao_destino AND r.id_transportadora != a.id_transportadora AND a.share < r.share
)
SELECT id_transportadora, regiao_destino, orders, late, mean_lead_time, keepable_days, alt_carrier, alt_orders, late_avoided, extra_cost
FROM pairs JOIN limits USING (id_transportadora, regiao_destino) WHERE place = 1 AND mean_lead_time > 5
"""
