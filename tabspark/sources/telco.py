"""Column layout of the subscriber exports used by the churn jobs.

The operators take column names as arguments; these are the defaults for the
telecom subscriber exports.
"""

# Identifier spellings seen in export headers; never features.
ID_COLUMNS = ("customerID", "CustomerID", "customer_id")
# The raw target column.
TARGET = "Churn"
# Load metadata carried along for audit; never profiled, never features.
META_COLUMNS = ("source_file", "ingested_at")
# Numeric feature columns, in table order.
NUMERIC_COLUMNS = ("SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges")
# Numeric columns that arrive as text and are parsed leniently.
NUMBER_TEXT_COLUMNS = ("TotalCharges",)
# Categorical feature columns, in table order.
CATEGORICAL_COLUMNS = (
    "gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
)
# Columns of the cleaned table: numerics, target, metadata, categoricals.
CLEAN_COLUMNS = NUMERIC_COLUMNS + (TARGET,) + META_COLUMNS + CATEGORICAL_COLUMNS
# Data columns of the cleaned table (everything but the metadata).
DATA_COLUMNS = NUMERIC_COLUMNS + (TARGET,) + CATEGORICAL_COLUMNS
