"""The jobs: functions that read landed data and return or store DataFrames."""
