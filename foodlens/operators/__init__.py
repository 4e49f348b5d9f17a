"""DataFrame -> DataFrame analytics, grouped by subject.

Every operator takes DataFrames with the input schemas (or the output of
another operator) and returns a lazy DataFrame; nothing is collected.
"""

# Focus counties of the regional reports, in the order they are listed.
FOCUS_COUNTIES = ("Veltmoor", "Quellbrook", "Carrowind", "Delmerin", "Ashvane")

# Year of the latest census and of the "current" reports.
REPORT_YEAR = 2023

# Base year of the recovery comparison.
BASE_YEAR = 2019
