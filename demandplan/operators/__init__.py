"""The planning steps, each a function of DataFrames."""
