"""Parse raw CSV records into typed rows, handling inconsistent headers and schema drift."""
