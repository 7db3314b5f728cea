"""Column names and domain constants shared across the library."""

# Shorthand for long claims column names.
UMR = "unique_market_reference_umr"
PERIOD = "reporting_period_end_date"
STORED_SECTION_KEY = "umr_risk_section"
STORED_CONTRACT_KEY = "umr_risk_cat_section"

# The names that callers use for UMR and PERIOD in parameter lists and filter fields.
UMR_FIELD = "Unique_Market_Reference_UMR"
PERIOD_FIELD = "Reporting_Period_End_Date"

# A TPA handles claims, a coverholder sells the policies and an underwriter carries the risk.
TPA = "TPA"
COVERHOLDER = "Coverholder"
UNDERWRITER = "Underwriter"
ROLES = (TPA, COVERHOLDER, UNDERWRITER)
ADMIN = "admin"
BROKER = "Broker"

# The claims column that holds the reported party name for each role. Underwriters are identified only through links.
REPORTED_NAME_COLUMNS = {TPA: "tpa_name", COVERHOLDER: "coverholder_name"}

# The data type of all monetary totals.
MONEY_TOTAL = "decimal(28,2)"
