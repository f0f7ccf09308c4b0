"""Jobs that compose several operators: dashboards, change runs, traces and
reports over the whole request log."""
