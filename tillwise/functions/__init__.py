"""Column expressions shared by the operators (dates, calendar age, exact money)."""
