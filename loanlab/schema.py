"""The loan table: its columns, types and the feature lists used by the models."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the loan table, in stored order, with their Spark SQL types.
LOAN_COLUMNS: list[tuple[str, str]] = [
    ("loan_id", "bigint"),
    ("user_id", "bigint"),
    ("total_loan", "double"),
    ("year_of_loan", "int"),
    ("interest", "double"),
    ("monthly_payment", "double"),
    ("class", "string"),
    ("sub_class", "string"),
    ("work_type", "string"),
    ("employer_type", "string"),
    ("industry", "string"),
    ("work_year", "string"),
    ("house_exist", "int"),
    ("house_loan_status", "int"),
    ("censor_status", "int"),
    ("marriage", "int"),
    ("offsprings", "int"),
    ("issue_date", "date"),
    ("use", "int"),
    ("post_code", "int"),
    ("region", "int"),
    ("debt_loan_ratio", "double"),
    ("del_in_18month", "int"),
    ("scoring_low", "double"),
    ("scoring_high", "double"),
    ("pub_dero_bankrup", "int"),
    ("early_return", "int"),
    ("early_return_amount", "double"),
    ("early_return_amount_3mon", "double"),
    ("recircle_b", "double"),
    ("recircle_u", "double"),
    ("initial_list_status", "int"),
    ("earlies_credit_mon", "string"),
    ("title", "int"),
    ("policy_code", "int"),
    ("f0", "double"),
    ("f1", "double"),
    ("f2", "double"),
    ("f3", "double"),
    ("f4", "double"),
    ("f5", "double"),
    ("is_default", "int"),
    ("received_at", "timestamp"),
]

# The CSV export files carry every loan column except the capture time.
EXPORT_COLUMNS: list[tuple[str, str]] = [c for c in LOAN_COLUMNS if c[0] != "received_at"]
EXPORT_HEADER = ",".join(name for name, _ in EXPORT_COLUMNS)

LABEL = "is_default"
ID = "loan_id"

# Categorical columns, encoded as frequency-ranked codes before modelling.
CATEGORY_COLUMNS = ["class", "sub_class", "work_type", "employer_type", "industry", "work_year"]

# The 37 model features in vector order: loan terms, the six category codes, then the
# borrower, credit-history and anonymous numeric columns.
FEATURE_COLUMNS = (
    ["total_loan", "year_of_loan", "interest", "monthly_payment"]
    + [f"{c}_index" for c in CATEGORY_COLUMNS]
    + [
        "house_exist", "house_loan_status", "censor_status", "marriage", "offsprings", "use",
        "post_code", "region", "debt_loan_ratio", "del_in_18month", "scoring_low",
        "scoring_high", "pub_dero_bankrup", "early_return", "early_return_amount",
        "early_return_amount_3mon", "recircle_b", "recircle_u", "initial_list_status",
        "title", "policy_code", "f0", "f1", "f2", "f3", "f4", "f5",
    ]
)

# The 31 numeric model inputs (the features that are not category codes).
NUMERIC_FEATURES = [c for c in FEATURE_COLUMNS if not c.endswith("_index")]

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    """A nullable StructType for ``(name, sql type)`` pairs."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


LOAN_SCHEMA = struct_of(LOAN_COLUMNS)
EXPORT_SCHEMA = struct_of(EXPORT_COLUMNS)
COLUMN_TYPES = dict(LOAN_COLUMNS)
