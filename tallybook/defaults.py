"""Default job parameters. Jobs never read the system clock, so runs are reproducible.

The dates and invoice numbers apply only to the sample data, so the CLI requires explicit values for them.
"""

from datetime import date

# Reporting date.
AS_OF = date(2024, 6, 15)

# Lookback window for the weekly document batch.
RECENT_DAYS = 7

# Number of periods shown in the short revenue reports.
REPORTED_MONTHS = 12
REPORTED_QUARTERS = 4

# Invoice number used by single-invoice jobs.
INVOICE_NO = 2400000007

# Starting number for invoices drafted from time entries.
FIRST_DRAFT_NO = 2500000001

# Invoices with a missing or duplicate number are assigned unused numbers starting from this value.
FIRST_SPARE_NO = 9900000001

# Models train on data before this date and predict from this date onward.
TRAINING_CUTOFF = date(2024, 1, 1)
