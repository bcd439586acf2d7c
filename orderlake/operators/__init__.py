"""DataFrame-to-DataFrame operators over landed orders: quality checks, customers, orders, reports."""
