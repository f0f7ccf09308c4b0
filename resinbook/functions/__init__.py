"""Column expressions shared by the jobs: text keys, slugs, JSON columns,
display formats, money rounding and stable id assignment."""
