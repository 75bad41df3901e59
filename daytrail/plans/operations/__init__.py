"""Lake operations: the daily refresh of silver tables, publishing gold tables, and weekly maintenance."""
