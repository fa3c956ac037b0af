"""Analysis operators: functions from DataFrames to DataFrames."""
