"""Column names and schemas of the card transaction tables."""

from __future__ import annotations

# Anonymised principal components, in table order.
PCA_FEATURES = [f"V{i}" for i in range(1, 29)]

# The 13 features the models use, in the order they are packed into a vector.
SELECTED_FEATURES = ["V1", "V2", "V3", "V4", "V9", "V10", "V11", "V12", "V14", "V16", "V17", "V18", "V19"]

LABEL = "Class"
KEY = "txn_id"
TIME = "Time"
AMOUNT = "Amount"
FLAG = "Fraud"

# Every column of a transaction record, in table order, with its Spark type.
TXN_TYPES = (
    [("txn_id", "bigint"), ("merchant_id", "bigint"), ("Time", "double")]
    + [(c, "double") for c in PCA_FEATURES]
    + [("Amount", "double"), ("Class", "int")]
)
TXN_COLUMNS = [c for c, _ in TXN_TYPES]
DOUBLE_COLUMNS = [c for c, t in TXN_TYPES if t == "double"]
TXN_DDL = ", ".join(f"`{c}` {t.upper()}" for c, t in TXN_TYPES)

# The 31 columns profiled by the descriptive statistics (no ids).
PROFILE_COLUMNS = ["Time"] + PCA_FEATURES + ["Amount", "Class"]

REQUEST_DDL = "request_id BIGINT, sent_at TIMESTAMP, feature STRING"
