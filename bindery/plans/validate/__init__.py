"""Row-level validation of staged data and type casting of the accepted rows."""
