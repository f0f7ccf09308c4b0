"""Reading the business tables and the request log; writing result tables."""
