"""DataFrame operators shared across jobs, designed to handle data skew such as one key with a third of the rows."""
