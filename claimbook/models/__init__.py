"""Statistical and machine learning models for companies, filings and account descriptions."""
