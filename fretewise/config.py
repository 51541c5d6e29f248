"""Business constants of the delivery pipeline, all overridable by argument."""

# Order key of the records the sales system emits for test traffic.
TEST_ORDER_KEY = "PED-TESTE"

# Contractual delivery SLA: an order is late when its lead time is above this.
SLA_DAYS = 5

# Transit days added to the purchase date when no delivery date is known.
IMPUTED_TRANSIT_DAYS = 4

# Whole-cell texts that the feeds use for a missing value.
MISSING_TOKENS = ("", "N/A", "n/a", "NA", "<NA>", "#N/A", "NaN", "nan", "NULL", "null", "None")

# Destination region codes and their display names, in dashboard order.
REGION_NAMES = {0: "Sul", 1: "Sudeste", 2: "Norte", 3: "Nordeste"}

# Labels of the late flag: 0 on time, 1 late; and the status chart colours.
STATUS_LABELS = {0: "No prazo", 1: "Em atraso"}
STATUS_COLORS = {0: "good", 1: "bad"}

# Model settings: seed, held-out share, forest size, depth (the engine's cap) and
# threshold bins per feature: more than the 500 values of the queue, so every split point is tried.
SEED = 42
TEST_SHARE = 0.30
TREES = 100
MAX_DEPTH = 30
MAX_BINS = 512

# Features of the late-delivery model, as plain unscaled numbers.
MODEL_FEATURES = ("sk_transportadora", "dia_semana_faturamento", "volume_fila_estoque")
MODEL_TARGET = "flg_atraso"

# Display labels of the features on the dashboard.
FEATURE_LABELS = {
    "sk_transportadora": "Transportadora", "regiao_pedido": "Regiao destino",
    "volume_fila_estoque": "Fila estoque", "dia_semana_faturamento": "Dia faturamento",
}

# Canonical order-key format: prefix and minimum number of digits.
ORDER_KEY_PREFIX = "PED-"
ORDER_KEY_DIGITS = 5
