"""Domain constants for the billing audit.

A *ladder* row is one billing code in one cycle with six amount columns: five months of
history and the active month.
"""

HISTORY_COLUMNS = (
    "amount_5_ago",
    "amount_4_ago",
    "amount_3_ago",
    "amount_2_ago",
    "amount_1_ago",
)
AMOUNT_COLUMNS = (*HISTORY_COLUMNS, "active_amount")

CODE_KEY = ("billing_code", "bill_type")
SERIES_KEY = ("bill_type", "billing_code", "cycle_number")
CYCLE_PERIOD = ("bill_year", "bill_month", "cycle_number")
REQUIRED_FIELDS = (*CYCLE_PERIOD, "bill_type", "billing_code")

MONEY_TYPE = "decimal(15,2)"
MONEY_TOTAL_TYPE = "decimal(25,2)"

# Maps each bill type to its sheet in a cycle file.
SHEET_NAME_BY_BILL_TYPE = {
    "SEC": "Single Event Charges",
    "ACR": "Account Corrections",
    "SUB": "Subscription Plans",
    "ADD": "Line Add-ons",
}
BILL_TYPES = tuple(SHEET_NAME_BY_BILL_TYPE)

# Bill types whose descriptions come from a separate lookup list rather than the cycle file.
DESCRIPTION_LOOKUP_TYPES = ("SEC", "ACR")

# The billing code of a sheet's total row.
GRAND_TOTAL = "Grand Total"

# Allowed values in the case table.
SEVERITIES = ("low", "medium", "high", "critical")
UNRESOLVED_STATUSES = ("open", "investigating")
CLOSED_STATUSES = ("resolved", "false_positive")
CASE_STATUSES = (*UNRESOLVED_STATUSES, *CLOSED_STATUSES)
ANOMALY_TYPES = ("threshold_exceeded", "spike", "drop", "zero_drop")

MAX_CYCLE_NUMBER = 30

# Load status messages in the processing log.
RUN_STARTED = "run started"
RUN_COMPLETED = "run completed"
RUN_FAILED = "run failed"
