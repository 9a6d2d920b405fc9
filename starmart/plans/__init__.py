"""The star-schema model and the builders that apply it: dimensions, facts, typed tables, merges."""
