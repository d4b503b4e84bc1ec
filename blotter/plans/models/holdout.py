"""Time-based train/test split shared by all models."""

FIRST_TEST_MONTH = 201601
LAST_TEST_MONTH = 201612
