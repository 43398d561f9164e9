"""Forum operators: functions from DataFrames to DataFrames."""
